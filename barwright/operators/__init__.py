"""DataFrame-to-DataFrame operators.

Reference SQL for testing sits beside the operators as ``<name>.sql`` files
written for DuckDB; :func:`reference_sql` loads one.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    return (Path(__file__).with_name(f"{name}.sql")).read_text()

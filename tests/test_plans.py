"""Physical-plan checks of the flagship pipeline."""

import re

from barwright.operators import indicators as ind
from barwright.sources.tables import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ind.indicator_fact(read_raw(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the partial-then-final dedup on (symbol, date), one on symbol.
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, trading_date#\d+, \d+\)", plan)
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)
    assert "partial_min" in plan
    # The recurrence is one grouped Arrow step; no row-at-a-time Python UDF.
    assert "FlatMapGroupsInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_prunes_scan_columns(spark, sf001):
    df = read_raw(spark, sf001).select("symbol", "close").where("close > 10")
    plan = _plan(df)
    assert "ReadSchema: struct<symbol:string,close:double>" in plan
    assert "PushedFilters: [IsNotNull(close), GreaterThan(close,10.0)]" in plan


def test_stored_raw_scan_prunes_date_partitions(spark, tmp_path):
    from barwright.sources import raw_store
    from helpers import day, raw_rows

    rows = [("A", day(i), 1.0, 1.0, 1.0, 1.0, 1, "t") for i in range(10)]
    raw_store.write_raw(raw_rows(spark, rows), str(tmp_path / "raw"))
    stored = raw_store.read_stored_raw(spark, str(tmp_path / "raw"))
    scan = raw_store.scan_raw(stored, ["A"], day(3), day(4))
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(trading_date" in plan and "PushedFilters" in plan
    assert sorted(r["trading_date"] for r in scan.collect()) == [day(3), day(4)]

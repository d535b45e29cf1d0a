"""barwright: daily market-bar analytics on Spark.

The package turns archived vendor responses and landed NDJSON objects into a
deduplicated raw bar table, and the raw table into a published fact of
per-symbol returns, moving averages, volatility, EMA and RSI.  Every operator
is a ``DataFrame -> DataFrame`` function; I/O lives in ``barwright.sources``
and end-to-end jobs in ``barwright.plans``.
"""

__version__ = "0.1.0"

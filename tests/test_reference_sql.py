"""Jobs against their DuckDB reference SQL over the shared test tables."""

import pytest

from barwright.operators import indicators, loads
from barwright.plans import ingestion, monitoring, pipeline, publishing, series
from compare import assert_same


def test_ordered_series_order(spark, sf001):
    assert_same(series.ordered_series(spark, sf001), sf001, indicators.ORDERED_SERIES_SQL, ordered=True)


def test_approx_stats_within_tolerance(spark, sf001):
    est = monitoring.approx_table_stats(spark, sf001).first()
    exact = monitoring.table_stats(spark, sf001).first()
    from compare import duck_rows
    _, ((dates,),) = duck_rows(sf001, "SELECT count(DISTINCT trading_date) FROM ohlcv_raw")
    assert est["rows"] == exact["rows"]
    assert est["symbols_approx"] == exact["symbols"]
    assert abs(est["dates_approx"] - dates) <= 0.05 * dates

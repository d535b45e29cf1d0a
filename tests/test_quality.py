import re

from barwright import schemas
from barwright.operators import indicators as ind
from barwright.operators import quality, staging
from helpers import day, raw_rows


def report(staged, fact):
    return {(r["relation"], r["test"], r["columns"]): (r["failures"], r["passed"])
            for r in quality.quality_report(staged, fact).collect()}


def test_clean_data_passes(spark):
    raw = raw_rows(spark, [("A", day(i), 1.0, 1.0, 1.0, 1.0, 1, "t") for i in range(3)])
    got = report(staging.staged_bars(raw), ind.indicator_fact(raw))
    assert len(got) == 7 and all(passed for _, passed in got.values())


def test_planted_faults_are_counted(spark):
    staged = spark.createDataFrame([
        ("A-2024-01-01", "A", day(0), 1.0, 1.0, 1.0, 1.0, 1, "t"),
        ("A-2024-01-01", "A", day(0), 2.0, 1.0, 1.0, 1.0, 1, "t"),
        (None, None, day(1), 1.0, 1.0, 1.0, 1.0, 1, "t"),
        (None, "B", None, 1.0, 1.0, 1.0, 1.0, 1, "t"),
    ], schemas.STAGED)
    fact = staged.select(schemas.RAW_COLUMNS).selectExpr(
        "symbol", "trading_date", "sector", "open", "high", "low", "close", "volume",
        *[f"CAST(NULL AS DOUBLE) AS {c}" for c in schemas.FACT_COLUMNS[8:]],
    )
    got = report(staged, fact)
    assert got[("staged_bars", "not_null", "ohlcv_id")] == (2, False)
    assert got[("staged_bars", "unique", "ohlcv_id")] == (1, False)
    assert got[("staged_bars", "not_null", "symbol")] == (1, False)
    assert got[("staged_bars", "not_null", "trading_date")] == (1, False)
    assert got[("fact", "unique_combination", "symbol,trading_date")] == (1, False)


def test_repeats_are_counted_for_any_text(spark):
    ids = ["A-05", "A-05", "A-5", "A- 5", "A-", "A-00", "A-32", "A-32", "A-32", "31", "31", "", "", "5", "A-31", None, None]
    staged = spark.createDataFrame([(i, "A", day(0), 1.0, 1.0, 1.0, 1.0, 1, "t") for i in ids], schemas.STAGED)
    dates = [("A", day(0)), ("A", day(0)), ("A", day(31)), ("A", None), ("A", None), (None, day(0)), ("B", day(0)), (None, None)]
    fact = spark.createDataFrame(dates, "symbol string, trading_date date")
    got = report(staged, fact)
    assert got[("staged_bars", "unique", "ohlcv_id")] == (4, False)
    assert got[("fact", "unique_combination", "symbol,trading_date")] == (2, False)
    assert got[("fact", "not_null", "trading_date")] == (3, False)
    assert all(failures == 0 for failures, _ in report(staged.limit(0), fact.limit(0)).values())


def test_unique_values_have_no_group_each(spark):
    raw = raw_rows(spark, [("A", day(0), 1.0, 1.0, 1.0, 1.0, 1, "t")])
    staged = staging.staged_bars(raw).localCheckpoint()
    plan = quality.quality_report(staged, ind.indicator_fact(raw).localCheckpoint())._jdf.queryExecution().optimizedPlan().toString()
    groups = re.findall(r"Aggregate \[([^]]*)\], \[", plan)
    assert groups and not [g for g in groups if re.search("(id|date)#", g)]


def test_not_null_counts_nan_as_a_value(spark):
    raw = raw_rows(spark, [("A", day(0), float("nan"), None, 1.0, 1.0, None, "t")])
    got = {r["column_name"]: r["nulls"] for r in quality.check_not_null(raw, schemas.RAW_COLUMNS).collect()}
    assert got["open"] == 0 and got["high"] == 1 and got["volume"] == 1 and got["symbol"] == 0


def test_raw_profile(spark):
    r = ("A", day(0), 1.0, 1.0, 1.0, 1.0, 1, "t")
    raw = raw_rows(spark, [r, r, ("A", day(0), 2.0, 1.0, 1.0, None, 1, "t"), ("B", day(0), None, 1.0, 1.0, 1.0, 1, "t")])
    p = quality.raw_quality_profile(raw).first().asDict()
    assert p == {"rows": 4, "keys": 2, "repeated_keys": 1, "exact_repeats": 1, "null_open": 1,
                 "null_high": 0, "null_low": 0, "null_close": 1, "null_volume": 0}
    assert p["keys"] == staging.dedup_bars(raw).count()

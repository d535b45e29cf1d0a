"""The published fact kept up to date: equal to a full rebuild, and never half-changed."""

import random

import pytest
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import indicators, quality, staging
from barwright.plans import publishing
from barwright.sources import published
from helpers import day, raw_rows


def made_bars(symbol, days, seed):
    """Invented closes, with nulls, zeros and repeated rows among them."""
    rng = random.Random(seed)
    rows = []
    for i in range(days):
        close = None if rng.random() < 0.1 else 0.0 if rng.random() < 0.03 else round(100 + rng.gauss(0, 5), 2)
        rows += [(symbol, day(i), close, close, close, close, i, "x")] * rng.choice([1, 1, 2])
    return rows


def rows_of(fact):
    return sorted((tuple(r[c] for c in schemas.FACT_COLUMNS) for r in fact.collect()), key=str)


def test_extended_fact_equals_a_full_rebuild(spark, tmp_path):
    """Every cut of the series in up to four runs gives the same values, to the last bit."""
    bars = [r for n, s in enumerate("ABCD") for r in made_bars(s, (130, 70, 25, 3)[n], n)]
    want = rows_of(indicators.indicator_fact(raw_rows(spark, bars)))
    for case, cuts in enumerate([(1, 2, 60), (49, 50, 51), (20, 100, 101)]):
        path, upto = str(tmp_path / str(case)), 0
        for cut in (*cuts, 1000):
            new = raw_rows(spark, [r for r in bars if day(upto) <= r[1] < day(cut)])
            publishing.refresh_fact(new, raw_rows(spark, [r for r in bars if r[1] < day(cut)]), path)
            upto = cut
        assert rows_of(published.read_fact(spark, path)) == want


def test_later_bars_do_not_read_the_history(spark, tmp_path):
    first, path = made_bars("A", 60, 1), str(tmp_path / "fact")
    publishing.refresh_fact(raw_rows(spark, first), raw_rows(spark, first), path)
    later = raw_rows(spark, [("A", day(70), 1.0, 1.0, 1.0, 1.0, 1, "x")])
    unreadable = raw_rows(spark, first).withColumn("close", F.raise_error(F.lit("history was read")).cast("double"))
    publishing.refresh_fact(later, unreadable, path)
    assert published.read_fact(spark, path).count() == len({r[1] for r in first}) + 1


def test_late_and_revised_bars_change_what_follows(spark, tmp_path):
    bars = made_bars("A", 60, 1) + made_bars("B", 60, 2)
    late = [r for r in bars if r[0] == "A" and r[1] == day(30)]
    early, path = [r for r in bars if r not in late], str(tmp_path / "fact")
    old = publishing.refresh_fact(raw_rows(spark, early), raw_rows(spark, early), path)
    before = rows_of(published.read_version(spark, old))
    more = [*late, ("B", day(90), 5.0, 5.0, 5.0, 5.0, 5, "x"), ("C", day(1), 7.0, 7.0, 7.0, 7.0, 7, "x")]
    publishing.refresh_fact(raw_rows(spark, more), raw_rows(spark, early + more), path)
    assert rows_of(published.read_fact(spark, path)) == rows_of(indicators.indicator_fact(raw_rows(spark, early + more)))
    assert rows_of(published.read_version(spark, old)) == before


def test_a_change_that_fails_leaves_the_fact_as_it_was(spark, tmp_path, monkeypatch):
    bars, path = made_bars("A", 20, 1) + made_bars("B", 20, 2), str(tmp_path / "fact")
    publishing.refresh_fact(raw_rows(spark, bars), raw_rows(spark, bars), path)
    before = rows_of(published.read_fact(spark, path))
    new = raw_rows(spark, [("A", day(5), 0.5, 0.5, 0.5, 0.5, 1, "x"), ("B", day(50), 1.0, 1.0, 1.0, 1.0, 1, "x")])
    raw = raw_rows(spark, bars).union(new)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(published, "write_text", stopped)  # all files are written, the manifest is not
        publishing.refresh_fact(new, raw, path)
    assert rows_of(published.read_fact(spark, path)) == before
    publishing.refresh_fact(new, raw, path)
    assert rows_of(published.read_fact(spark, path)) == rows_of(indicators.indicator_fact(raw))


def test_a_store_keeps_its_number_of_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MOST_PARTS", 2)
    bars, path = made_bars("A", 9, 1) + made_bars("B", 9, 2), str(tmp_path / "fact")
    published.publish_fact(indicators.resumable_fact(raw_rows(spark, bars)), path, buckets=3)
    for n in range(20, 25):
        new = [(s, day(n), 1.0, 1.0, 1.0, 1.0, 1, "x") for s in "AB"]
        bars += new
        publishing.refresh_fact(raw_rows(spark, new), raw_rows(spark, bars), path)
    assert rows_of(published.read_fact(spark, path)) == rows_of(indicators.indicator_fact(raw_rows(spark, bars)))


def test_the_data_tests_compute_the_fact_once(spark, sf001):
    from barwright.sources.tables import read_raw

    raw = read_raw(spark, sf001)
    report = quality.quality_report(staging.staged_bars(raw), indicators.indicator_fact(raw))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1


def test_publishing_writes_rows_where_they_are(spark, tmp_path):
    """The fact comes by symbol already; moving it once more would double what a publication shuffles."""
    days = [spark.createDataFrame([("A", day(n), "x", 1.0, 1.0, 1.0, 1.0, 1, *[None] * 8)], schemas.FACT) for n in range(3)]
    version = published.publish_fact(days[0].union(days[1]).union(days[2]), str(tmp_path / "fact"))
    assert len(list((tmp_path / "fact").rglob("data/*/part-*"))) == 3
    assert published.read_version(spark, version).count() == 3

"""Shared builders for small hand-made inputs."""

import datetime as dt

from barwright import schemas

DAY0 = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return DAY0 + dt.timedelta(days=n)


def raw_rows(spark, rows):
    """rows: (symbol, date, open, high, low, close, volume, sector) tuples."""
    return spark.createDataFrame(rows, schemas.RAW)


def series_rows(symbol, closes, sector="tech"):
    return [(symbol, day(i), c, c, c, c, 100, sector) for i, c in enumerate(closes)]


def by_key(df, key=("symbol", "trading_date")):
    return {tuple(r[k] for k in key): r for r in df.collect()}

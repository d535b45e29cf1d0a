"""Exponential smoothing and Wilder RSI over one symbol's ordered series.

These run inside Arrow-batched grouped tasks on the executors.  They use only
numpy, pandas and pyarrow, and the module is pickled by value, so executors do
not need this package installed.

``smooth(x, a)`` starts at the first non-null ``x`` and continues
``y = (1 - a) * y_prev + a * x``.  A NULL input repeats the previous value;
after ``k`` NULLs the next value is ``(d * y + a * x) / (d + a)`` with
``d = (1 - a) ** (k + 1)``.  That is pandas' ``ewm(adjust=False)`` with NULLs
kept in place, which is what is used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from barwright.functions import sliding

# Smoothing factors and warm-up lengths of the published indicators.
EMA_SPANS = (20, 50)
RSI_WINDOW = 14


def smooth(x: np.ndarray, alpha: float) -> np.ndarray:
    """Recursive smoothing of ``x`` (NaN marks NULL); NaN before the first value."""
    if len(x) == 0:
        return np.asarray(x, dtype="float64")
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def resumed(x: np.ndarray, alpha: float, last: float | None, nulls: int) -> np.ndarray:
    """``smooth`` of a series whose earlier part ended with the value ``last`` and then ``nulls`` NULLs."""
    if last is None:
        return smooth(x, alpha)
    before = np.concatenate([[last], np.full(nulls, np.nan)])
    return smooth(np.concatenate([before, x]), alpha)[len(before) :]


def gain_loss(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split returns into gain ``max(r, 0)`` and loss ``max(-r, 0)``, NULL kept NULL."""
    r = np.asarray(returns, dtype="float64")
    missing = np.isnan(r)
    gain = np.where(missing, np.nan, np.maximum(r, 0.0))
    loss = np.where(missing, np.nan, np.maximum(-r, 0.0))
    return gain, loss


def rsi(avg_gain: np.ndarray, avg_loss: np.ndarray) -> np.ndarray:
    """``100 - 100 / (1 + g / l)``; 100 when ``l`` is 0; NULL when ``l`` is NULL."""
    with np.errstate(divide="ignore", invalid="ignore"):
        value = 100.0 - 100.0 / (1.0 + avg_gain / avg_loss)
    value = np.where(avg_loss == 0.0, 100.0, value)
    return np.where(np.isnan(avg_loss), np.nan, value)


def masked(values: np.ndarray, row_num: np.ndarray, window: int) -> np.ndarray:
    return np.where(row_num >= window, values, np.nan)


def _nullable(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=np.isnan(values))


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False).astype("float64")


TAIL = pa.list_(pa.struct([("trading_date", pa.date32()), ("close", pa.float64())]))
RESUME = pa.struct([
    ("rows", pa.int64()), ("tail", TAIL), ("ema_20", pa.float64()), ("ema_50", pa.float64()),
    ("avg_gain", pa.float64()), ("avg_loss", pa.float64()), ("close_nulls", pa.int64()), ("return_nulls", pa.int64()),
])
#: Rows before a new one that its windows need, with the whole blocks of volatility's and one more for their first return.
TAIL_ROWS = 50


def _nulls_since(x: np.ndarray, before: int) -> int:
    """NULLs at the end of a series, ``before`` of them before ``x`` if ``x`` holds nothing else."""
    known = np.flatnonzero(~np.isnan(x))
    return int(len(x) - 1 - known[-1]) if len(known) else before + len(x)


def _recursive(table: pa.Table, state: dict | None = None) -> tuple[pa.Table, dict]:
    """One symbol's rows with ema_20, ema_50, rsi_14, and the state after the last; ``state`` is that before the first."""
    state = state or dict.fromkeys(RESUME.names) | {"tail": [], "close_nulls": 0, "return_nulls": 0}
    out, n = table, table.column("ticker_row_num").to_numpy(zero_copy_only=False)
    close, returns = _column(table, "close"), _column(table, "daily_return")
    smoothed = {}
    for span in EMA_SPANS:
        smoothed[f"ema_{span}"] = resumed(close, 2.0 / (span + 1), state[f"ema_{span}"], state["close_nulls"])
        out = out.append_column(f"ema_{span}", _nullable(masked(smoothed[f"ema_{span}"], n, span)))
    for name, part in zip(("avg_gain", "avg_loss"), gain_loss(returns)):
        smoothed[name] = resumed(part, 1.0 / RSI_WINDOW, state[name], state["return_nulls"])
    value = rsi(smoothed["avg_gain"], smoothed["avg_loss"])
    out = out.append_column(f"rsi_{RSI_WINDOW}", _nullable(masked(value, n, RSI_WINDOW)))
    after = {name: None if np.isnan(values[-1]) else float(values[-1]) for name, values in smoothed.items()}
    after |= {"close_nulls": _nulls_since(close, state["close_nulls"]), "return_nulls": _nulls_since(returns, state["return_nulls"])}
    return out, after


def _windowed(table: pa.Table) -> pa.Table:
    """One symbol's rows, without gaps in ``ticker_row_num``, with sma_20, sma_50 and volatility_20d."""
    n = table.column("ticker_row_num").to_numpy(zero_copy_only=False)
    for name, source, length, of in (
        ("sma_20", "close", 20, sliding.means), ("sma_50", "close", 50, sliding.means), ("volatility_20d", "daily_return", 20, sliding.deviations)
    ):
        known = table.column(source).is_valid().to_numpy(zero_copy_only=False)
        value = of(_column(table, source), known, int(n[0]) - 1, length)
        # NULL where there is nothing to average; a NaN among the values stays one.
        undefined = np.isnan(value) & ~np.isnan(of(np.zeros(len(n)), known, int(n[0]) - 1, length))
        table = table.append_column(name, pa.array(value, pa.float64(), mask=(n < length) | (np.isnan(value) & ~undefined)))
    return table


def _by_date(table: pa.Table) -> pa.Table:
    return table.sort_by([("trading_date", "ascending")])


def recursive_columns(table: pa.Table) -> pa.Table:
    """One symbol's rows in, the same rows in date order plus ema_20, ema_50, rsi_14.

    Needs ``trading_date``, ``ticker_row_num``, ``close`` and ``daily_return``;
    every other column passes through unchanged, exactly as Arrow carried it.
    """
    return _recursive(_by_date(table))[0]


def indicator_columns(table: pa.Table) -> pa.Table:
    """``recursive_columns`` with sma_20, sma_50 and volatility_20d before them."""
    return _recursive(_windowed(_by_date(table)))[0]


def _with_state(rows: pa.Table, out: pa.Table, after: dict) -> pa.Table:
    """``out`` with ``resume`` on its last row: the state after it, ``rows`` being all that are known."""
    tail = rows.select(["trading_date", "close"]).slice(max(0, len(rows) - TAIL_ROWS)).to_pylist()
    after |= {"tail": tail, "rows": rows.column("ticker_row_num")[-1].as_py()}
    return out.append_column("resume", pa.array([None] * (len(out) - 1) + [after], RESUME))


def resumable_columns(table: pa.Table) -> pa.Table:
    """``indicator_columns`` plus ``resume``: on the last row, the state after it."""
    table = _by_date(table)
    return _with_state(table, *_recursive(_windowed(table)))


def continued_columns(table: pa.Table, states: pa.Table) -> pa.Table:
    """``resumable_columns`` of later rows; ``states`` holds the state after the earlier ones.

    The last of the earlier rows come first in ``table``, marked by ``known``, and are left out of the result.
    """
    table = _by_date(table)
    earlier = len(table) - table.column("known").null_count
    return _with_state(table, *_recursive(_windowed(table).slice(earlier), states.column("resume")[0].as_py()))


def wilder_columns(table: pa.Table) -> pa.Table:
    """One symbol's rows plus unmasked gain, loss, avg_gain and avg_loss."""
    table = table.sort_by([("trading_date", "ascending")])
    gain, loss = gain_loss(_column(table, "daily_return"))
    out = table.append_column("gain", _nullable(gain)).append_column("loss", _nullable(loss))
    out = out.append_column("avg_gain", _nullable(smooth(gain, 1.0 / RSI_WINDOW)))
    return out.append_column("avg_loss", _nullable(smooth(loss, 1.0 / RSI_WINDOW)))


try:
    from pyspark import cloudpickle

    for module in (__import__(__name__, fromlist=["_"]), sliding):
        cloudpickle.register_pickle_by_value(module)
except Exception:  # an older cloudpickle pickles by reference; the package must then be installed
    pass

"""Column expressions that build text keys and landing object paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(symbol: str = "symbol", trading_date: str = "trading_date") -> Column:
    """``SYMBOL-YYYY-MM-DD``.  ``concat`` keeps NULL-in/NULL-out, unlike ``concat_ws``."""
    return F.concat(F.col(symbol), F.lit("-"), F.date_format(F.col(trading_date), "yyyy-MM-dd"))


def daily_object_path(symbol: str = "symbol", trading_date: str = "trading_date") -> Column:
    """``ticker=SYM/dt=YYYY-MM-DD.json``, with the symbol exactly as stored."""
    return F.concat(
        F.lit("ticker="), F.col(symbol), F.lit("/dt="),
        F.date_format(F.col(trading_date), "yyyy-MM-dd"), F.lit(".json"),
    )


def history_object_path(symbol: str = "symbol") -> Column:
    """``ticker=SYM/full_history.json``."""
    return F.concat(F.lit("ticker="), F.col(symbol), F.lit("/full_history.json"))

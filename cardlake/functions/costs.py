"""Column expressions for mana costs, which are sequences of symbols in braces such as ``{2}{F}{F/T}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_COST_PATTERN = r"\A(?:\{[^{}]++\})++\z"


def total_cost(cost: Column | str) -> Column:
    """Sum a cost's symbols: a number counts as its value, X as 0 and any other as 1. Return null if malformed."""
    symbols = F.regexp_extract_all(cost, F.lit(r"\{([^{}]+)\}"), 1)
    total = F.aggregate(
        symbols,
        F.lit(0).cast("bigint"),
        lambda acc, symbol: acc + _symbol_mana_value(symbol),
    )
    return F.when(F.rlike(cost, F.lit(_VALID_COST_PATTERN)), total)


def _symbol_mana_value(symbol: Column) -> Column:
    return (
        F.when(symbol.rlike(r"\A[0-9]{1,9}\z"), symbol.cast("bigint"))
        .when(symbol == "X", 0)
        .otherwise(1)
    )

"""Column helpers shared by the jobs: safe ratios, tiered rates, numeric text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commission tiers on order cost: (exclusive lower bound, rate on the whole cost),
# highest bound first. A cost at or below every bound earns nothing.
COMMISSION_TIERS: tuple[tuple[float, float], ...] = ((20.0, 0.25), (5.0, 0.15))


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tiered_rate(value: Column | str, tiers: Sequence[tuple[float, float]] = COMMISSION_TIERS) -> Column:
    """Rate × value for the first tier whose bound the value exceeds, else 0."""
    v = col_(value)
    out = None
    for bound, rate in tiers:
        out = F.when(v > bound, v * rate) if out is None else out.when(v > bound, v * rate)
    return out.otherwise(F.lit(0.0)) if out is not None else F.lit(0.0)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num ÷ den as a double; a zero or null divisor gives null, never infinity."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def whole_number(text: Column | str) -> Column:
    """A text holding only a whole number (spaces around allowed) as INT, else null."""
    digits = F.regexp_extract(col_(text), r"^\s*([0-9]+)\s*$", 1)
    return F.when(F.length(digits) > 0, digits).try_cast("int")


def sentinel_to_number(text: Column | str, word: str = "Others", value: int = 999) -> Column:
    """A text column of whole numbers as INT, with ``value`` for the exact catch-all ``word``."""
    return F.when(col_(text) == word, F.lit(value)).otherwise(whole_number(text))


def nan_to_null(c: Column | str) -> Column:
    v = col_(c)
    return F.when(F.isnan(v), F.lit(None)).otherwise(v)

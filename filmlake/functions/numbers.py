"""Numeric, boolean and monetary expressions. A missing number is always null, never NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract, rint, when

from filmlake.functions.text import WHITE_SPACE_CLASS, strip

_PADDING = f"[{WHITE_SPACE_CLASS}]*+"
_NUMBER_PATTERN = rf"\A{_PADDING}([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){_PADDING}\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def to_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double, else null. A plain cast would accept ``7d`` and ``NaN``."""
    return finite_or_null(regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double"))


def to_flag(text: Column | str) -> Column:
    """Parse ``true``/``1`` and ``false``/``0`` as a boolean, ignoring case. Return null for anything else."""
    normalized = lower(strip(text))
    return when(normalized.isin("true", "1"), True).when(
        normalized.isin("false", "0"), False
    )


def profit(revenue: str = "revenue", budget: str = "budget_x") -> Column:
    """Return revenue minus budget, or null if either is null."""
    return col(revenue) - col(budget)


def is_profitable(revenue: str = "revenue", budget: str = "budget_x") -> Column:
    """Return whether revenue exceeds budget, or false if either is null."""
    return coalesce(col(revenue) > col(budget), lit(False))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none.

    Integer and fractional parts are summed separately to limit floating-point error. The integer sum is exact up to
    2**53, so large totals do not lose cents and partitioning has a negligible effect on the result.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    rounded = rint(amount)
    return coalesce(F.sum(rounded) + F.sum(amount - rounded), lit(0.0))

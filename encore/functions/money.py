"""Money arithmetic that stays exact: decimals throughout, one rounding at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums and rounded means are reported at this type.
RESULT_MONEY = "decimal(38,2)"


def line_revenue(price: str = "unit_price", quantity: str = "quantity") -> Column:
    """Revenue of one invoice line: unit price times quantity (NULL price adds nothing)."""
    return F.col(price) * F.col(quantity)


def as_money(col: Column) -> Column:
    """Cast a money value or sum to the reported decimal type."""
    return col.cast(RESULT_MONEY)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero; NULL when dividing by 0.

    The numerator is narrowed to ``decimal(22, s)`` first, so the quotient keeps
    18 decimal places before the single final rounding.
    """
    num = numerator.cast("decimal(22,4)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(38,{scale})")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` kept to 18 decimal places, for means of ratios."""
    return F.try_divide(numerator.cast("decimal(22,4)"), denominator.cast("decimal(20,0)"))


def round_money(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and report it at the money type."""
    return F.round(col, scale).cast(f"decimal(38,{scale})")


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    whole_d = whole.cast("double")
    return F.when(whole_d != 0, part.cast("double") * F.lit(100.0) / whole_d)

"""Sums, ratios and rounding that are deterministic regardless of partitioning.

Floating-point sums depend on row order, which can change ties and rounded results. Monetary amounts are therefore
summed in two parts: a decimal with scale 10, and a double residual for whatever the decimal cannot represent. Typical
amounts have no residual and sum exactly. Those of 10^15 or more, or with more decimals, are not rejected or truncated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from revlake.functions import ColumnOrName, as_column

# Decimal type for a single amount, and a wider type so that sums do not overflow.
_AMOUNT, _SUM = "decimal(25,10)", "decimal(36,10)"


def _split(amount: Column) -> tuple[Column, Column]:
    decimal_part = amount.try_cast(_AMOUNT)
    return decimal_part.cast(_SUM), amount.cast("double") - coalesce_zero(
        decimal_part.cast("double")
    )


def _value_where(value: ColumnOrName, where: ColumnOrName | None) -> Column:
    return (
        as_column(value) if where is None else when(as_column(where), as_column(value))
    )


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Return the sum of `amount` as a double, optionally filtered by `where`, or 0 if no rows match."""
    decimal_part, residual = _split(_value_where(amount, where))
    return coalesce_zero(F.sum(decimal_part).cast("double")) + coalesce_zero(
        F.sum(residual)
    )


def amount_part_names(name: str) -> list[str]:
    """Return the column names for an amount's decimal part, residual and count of non-zero residuals."""
    return [name, f"{name}_rest", f"{name}_rests"]


def split_amount(
    name: str, amount: ColumnOrName, sign: Column | int = 1
) -> dict[str, Column]:
    """Split an amount into columns that are summed separately. A `sign` of -1 retracts the amount from a total."""
    decimal_part, residual = _split(as_column(amount))
    parts = [coalesce_zero(decimal_part), residual, (residual != 0).cast("long")]
    return {
        column: apply_sign(part, sign)
        for column, part in zip(amount_part_names(name), parts)
    }


def combine_amount_parts(name: str) -> Column:
    """Combine summed parts into a total, discarding leftover rounding error once all residuals are retracted."""
    decimal_part, residual, residual_count = map(col, amount_part_names(name))
    return decimal_part.cast("double") + when(residual_count != 0, residual).otherwise(
        0.0
    )


def apply_sign(value: ColumnOrName, sign: Column | int) -> Column:
    """Negate `value` unless `sign` is positive. Multiplying instead would reduce the scale of a wide decimal."""
    return when(lit(sign) > 0, as_column(value)).otherwise(-as_column(value))


def sum_counts(count: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Return the sum of partial counts, optionally filtered by `where`, or 0 if no rows match."""
    return coalesce_zero(F.sum(_value_where(count, where)))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, for example in unmatched rows of an outer join."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` in double precision, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator * 100`, or null if `denominator` is 0."""
    return ratio(numerator, denominator) * 100


def round2(value: ColumnOrName) -> Column:
    """Round to two decimal places as NumPy does: scale by 100, then round half to even."""
    return rint(as_column(value).cast("double") * 100) / 100


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `percent` rounded to two decimal places."""
    return round2(percent(numerator, denominator))

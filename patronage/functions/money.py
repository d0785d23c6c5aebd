"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles but summed as decimals, so totals do not depend on partitioning
and half cents round correctly. String arguments are SQL expressions, usually just a column name.

Amounts that would overflow a decimal, such as a mistyped 1e30, are summed separately as doubles. A *total*
is a struct of both sums, so an oversized amount only reduces the precision of aggregates that include it.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38, 10)"

# Below this limit, nine trillion amounts can be summed as cents before a 64-bit integer overflows.
_FAST_PATH_LIMIT = 10_000
_DECIMAL_LIMIT = 1e21


def is_finite(amount: str) -> Column:
    """Check that the amount is neither NaN nor infinite; false for null."""
    return F.expr(f"coalesce({_is_finite_sql(amount)}, false)")


def exact(amount: str) -> Column:
    """Cast the amount to a decimal, returning 0 if it is `oversized` and null if it is not finite."""
    return F.expr(_to_decimal_sql(amount))


def oversized(amount: str) -> Column:
    """Return the amount if it is finite but too large for `exact`, otherwise 0."""
    return F.expr(
        f"if(abs({amount}) >= {_DECIMAL_LIMIT} AND {_is_finite_sql(amount)}, double({amount}), 0D)"
    )


def sum_amounts(amount: str, empty: int | None = 0) -> Column:
    """Sum a group's finite amounts into a total struct, defaulting to `empty` if there are none."""
    return build_total(exact_sum(amount, empty), F.sum(oversized(amount)))


def build_total(exact_part: Column, oversized_part: Column) -> Column:
    """Build a total struct from the sums of `exact` and `oversized` amounts."""
    return F.struct(
        exact_part.alias("exact"),
        F.coalesce(oversized_part, F.lit(0.0)).alias("oversized"),
    )


def merge_totals(total: str, over: WindowSpec | None = None) -> Column:
    """Sum a column of total structs, as an aggregate or over a window."""
    sums = [F.sum(F.col(total)[field]) for field in ("exact", "oversized")]
    return build_total(
        *[field_sum.over(over) if over else field_sum for field_sum in sums]
    )


def total_to_double(
    total: Column, scale: int | None = None, half_even: bool = False
) -> Column:
    """Convert a total struct to a double, rounding with `round_to_double` if `scale` is given."""
    exact_part = (
        total["exact"].cast("double")
        if scale is None
        else round_to_double(total["exact"], scale, half_even)
    )
    return exact_part + total["oversized"]


def money_sum(amount: str, scale: int | None = None, empty: int | None = 0) -> Column:
    """Sum a group's finite amounts and convert the result with `total_to_double`."""
    return total_to_double(sum_amounts(amount, empty), scale)


def exact_sum(amount: str, empty: int | None = 0) -> Column:
    """Return the decimal sum of a group's `exact` amounts, or `empty` if there are none."""
    return F.coalesce(
        combine_amount_sums(*map(F.sum, split_amount(amount))), F.lit(empty)
    )


def split_amount(amount: str) -> tuple[Column, Column]:
    """Split an amount into integer-cents and decimal columns to sum separately. At most one is non-null.

    Casting a double to a decimal is slow, so small amounts in whole cents take the integer fast path.
    """
    cents = f"rint({amount} * 100)"
    is_fast_path = f"abs({amount}) < {_FAST_PATH_LIMIT} AND {cents} / 100 = {amount}"
    return F.expr(f"if({is_fast_path}, cast({cents} AS bigint), NULL)"), F.expr(
        f"if({is_fast_path}, NULL, {_to_decimal_sql(amount)})"
    )


def combine_amount_sums(cents_sum: Column, decimal_sum: Column) -> Column:
    """Combine the sums of the two `split_amount` columns into one decimal; null if both are null."""
    fast_path_sum = (cents_sum * F.expr("0.01BD")).cast(DECIMAL_TYPE)
    return F.coalesce(fast_path_sum + decimal_sum, fast_path_sum, decimal_sum)


def deterministic_sum(value: Column) -> Column:
    """Sum doubles of moderate magnitude to 13 decimal places.

    Each value is split into two integer-valued parts, so the result does not depend on row order.
    """
    high = F.rint(value * 2**16)
    low = F.rint((value * 2**16 - high) * 2**28)
    return (F.sum(high) + F.sum(low) / 2**28) / 2**16


def round_to_double(value: Column, scale: int = 2, half_even: bool = False) -> Column:
    """Round a decimal to `scale` places and cast it to a double. Ties round away from zero unless `half_even`."""
    return (F.bround if half_even else F.round)(value, scale).cast("double")


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide integers or decimals, rounding the exact quotient only once; null if the denominator is zero.

    Decimal division is inexact and could turn a near tie into a tie. To avoid double rounding, the quotient
    is truncated to one extra decimal place, and any remainder is recorded in a trailing sticky digit.
    """
    factor = 10 ** (scale + 1)
    dividend = numerator.cast(DECIMAL_TYPE) * factor
    divisor = F.nullifzero(denominator.cast(DECIMAL_TYPE))
    remainder = dividend % divisor
    sticky_digit = (F.signum(remainder) * F.signum(divisor)).cast("int")
    return round_to_double(
        ((dividend - remainder) / divisor * 10 + sticky_digit) / (factor * 10),
        scale,
        half_even,
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return the unrounded percentage, or null if `whole` is zero."""
    return safe_divide(part, whole) * 100


def _is_finite_sql(amount: str) -> str:
    return f"abs({amount}) < double('infinity')"


def _to_decimal_sql(amount: str) -> str:
    return f"if(abs({amount}) < {_DECIMAL_LIMIT}, cast({amount} AS {DECIMAL_TYPE}), if({_is_finite_sql(amount)}, 0, NULL))"

"""Integer arithmetic, and decimal rounding that is unaffected by floating-point representation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName, column

_EXACT_DECIMAL_TYPE = "decimal(30,17)"
_INTEGER_DECIMAL_TYPE = "decimal(20,0)"

# Well above the error of a few double operations, but small enough that few rows fall within it.
_TIE_TOLERANCE = 1e-9
_MAX_ROUNDABLE = 1e18


def div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division by a positive divisor, rounding down."""
    return div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division by a positive divisor, rounding up."""
    return -floor_div(-dividend, divisor)


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total without rounding, or null if `total` is 0."""
    return F.try_divide(100.0 * column(part), total)


def speedup(baseline_time: ColumnOrName, new_time: ColumnOrName) -> Column:
    """Return baseline_time / new_time, or 0 if either is null or `new_time` is not positive."""
    return F.coalesce(
        F.when(column(new_time) > 0, column(baseline_time) / column(new_time)),
        F.lit(0.0),
    )


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, decimals: int
) -> Column:
    """Divide two doubles using their decimal representations, rounding half away from zero."""
    estimate = F.try_divide(dividend, divisor)
    return _round_quotient(
        estimate, _to_decimal(dividend), _to_decimal(divisor), decimals
    )


def rounded_integer_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, decimals: int, factor: int = 1
) -> Column:
    """Return factor * dividend / divisor for integer columns, rounded half away from zero."""
    dividend = column(dividend)
    divisor = column(divisor)
    estimate = F.try_divide(dividend, divisor)
    return _round_quotient(
        estimate,
        dividend.cast(_INTEGER_DECIMAL_TYPE),
        divisor.cast(_INTEGER_DECIMAL_TYPE),
        decimals,
        factor,
    )


def percent_change(before: ColumnOrName, after: ColumnOrName, decimals: int) -> Column:
    """Return 100 * (after - before) / before, rounded half away from zero, or null if `before` is 0."""
    estimate = F.try_divide(column(after) - column(before), before)
    return _round_quotient(
        estimate,
        _to_decimal(after) - _to_decimal(before),
        _to_decimal(before),
        decimals,
        100,
    )


def rounded_mean(value: ColumnOrName, decimals: int) -> Column:
    """Aggregate doubles to their mean using decimal arithmetic, rounding half away from zero."""
    decimal_value = column(value).try_cast(_EXACT_DECIMAL_TYPE)
    count = F.count(value)
    total = F.when(F.count(decimal_value) == count, F.try_sum(decimal_value))
    estimate = F.coalesce(F.try_divide(total.cast("double"), count), F.avg(value))
    return _round_quotient(estimate, total, count.cast(_INTEGER_DECIMAL_TYPE), decimals)


def _to_decimal(value: ColumnOrName) -> Column:
    """Cast a double to its shortest round-trip decimal, or null if that does not fit the type."""
    decimal_value = column(value).try_cast(_EXACT_DECIMAL_TYPE)
    return F.when(decimal_value.cast("double") == column(value), decimal_value)


def _round_quotient(
    estimate: Column, dividend: Column, divisor: Column, decimals: int, factor: int = 1
) -> Column:
    """Round factor * dividend / divisor, given a floating-point estimate of the quotient.

    The estimate is accurate enough for almost every row. Slower decimal arithmetic runs only when
    it is so close to a tie that floating-point error could round it in the wrong direction.
    """
    multiplier = factor * 10**decimals
    scaled = estimate * multiplier
    is_near_tie = 0.5 - F.abs(scaled - F.rint(scaled)) <= _TIE_TOLERANCE * (
        1 + F.abs(scaled)
    )
    half_units = div(dividend, divisor * F.lit(Decimal("0.5") / multiplier))
    exact = half_units - div(half_units, 2)
    rounded = F.coalesce(
        F.when(is_near_tie & (F.abs(scaled) < _MAX_ROUNDABLE), exact), F.rint(scaled)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / 10**decimals + 0.0

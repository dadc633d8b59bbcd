"""Column functions for ratios and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB = 2**62

# Close to Spark's decimal limit. Larger values print as 17 significant digits followed by zeros.
_MAX_EXACT_VALUE = 4e37


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def deviation_pct(actual: Column, expected: Column) -> Column:
    """Return the absolute percentage deviation from ``expected``, or null if ``expected`` is 0."""
    return F.abs(F.try_divide(actual - expected, expected)) * 100


def fixed_text(value: Column, decimals: int) -> Column:
    """Format without separators, rounding the exact double half to even: 80.25 gives ``80.2``."""
    return F.replace(_format_with_separators(value, decimals), F.lit(","))


def percent_text(share: Column) -> Column:
    """Format a fraction between 0 and 1 as a percentage, such as ``92.5%``."""
    return F.concat(fixed_text(share * 100, 1), F.lit("%"))


def money_text(amount: Column) -> Column:
    """Format an amount as currency, such as ``$1,234.50``."""
    return F.concat(F.lit("$"), _format_with_separators(amount, 2))


def _format_with_separators(value: Column, decimals: int) -> Column:
    # Spark prints only enough digits to round-trip a double, which loses cents in the trillions.
    # Rebuild large values as decimals from their integer and fractional parts first.
    integer_part = value.try_cast("bigint")
    exact_decimal = integer_part + (value - integer_part).cast("decimal(17, 17)")
    # Values beyond the bigint range have no fractional part and are split across two bigints.
    high_limb = (value / _LIMB).try_cast("bigint")
    wide_decimal = high_limb.cast("decimal(19, 0)") * _LIMB + (
        value % float(_LIMB)
    ).cast("bigint")
    magnitude = F.abs(value)
    return (
        F.when(magnitude.between(1e12, _LIMB), F.format_number(exact_decimal, decimals))
        .when(
            magnitude.between(_LIMB, _MAX_EXACT_VALUE),
            F.format_number(wide_decimal, decimals),
        )
        .otherwise(F.format_number(value, decimals))
    )

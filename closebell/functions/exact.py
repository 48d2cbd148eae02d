"""Deterministic formulas that round once, half away from zero, so results do not depend on partitioning.

Spark's decimal ``avg`` rounds to a few extra places before the caller rounds again, and ``stddev`` sums doubles
in task completion order. Either can change the last reported digit. These formulas use exact sums instead.
They take and return Spark SQL expression strings, so they can be composed.
"""

from decimal import Decimal


def power_of_ten(exponent: int) -> str:
    """Return ``10 ** exponent`` as a decimal literal."""
    return f"{Decimal(10) ** exponent:f}BD"


def round_to_scale(value: str, scale: int, precision: int = 18) -> str:
    """Round a decimal or integer value to ``scale`` decimal places."""
    return f"cast({value} as decimal({precision},{scale}))"


def mean(
    total: str, count: str, scale: int, exponent: int = 0, precision: int = 18
) -> str:
    """Compute ``total * 10 ** exponent / count`` for an integer total, returning null if the count is 0.

    The quotient has twelve extra decimal places, enough to distinguish ties from near-ties for up to 10^12 values.
    """
    quotient = f"try_divide(cast({total} as decimal(26,0)), {count})"
    return round_to_scale(
        f"round({quotient}, {scale + exponent}) * {power_of_ten(exponent)}",
        scale,
        precision,
    )


def divide_decimals(
    numerator: str, denominator: str, scale: int, precision: int = 18
) -> str:
    """Divide two high-precision decimals, for which Spark's division may keep as few as six decimal places.

    The quotient is truncated to one extra digit, which determines the rounding. Returns null if the denominator is 0.
    """
    scaled_numerator = f"(({numerator}) * {power_of_ten(scale + 1)})"
    truncated = f"try_divide({scaled_numerator} - try_mod({scaled_numerator}, {denominator}), {denominator})"
    return round_to_scale(
        f"cast({truncated} as decimal(30,0)) * {power_of_ten(-scale - 1)}",
        scale,
        precision,
    )


def percent_change(first: str, last: str, scale: int = 2, precision: int = 18) -> str:
    """Compute the percent change from ``first`` to ``last``, returning null if ``first`` is 0."""
    return round_to_scale(
        f"try_divide(({last} - {first}) * 100, {first})", scale, precision
    )


def sample_variance(count: str, total: str, sum_squares: str) -> str:
    """Compute the sample variance of integers as a double, returning null for fewer than two values."""
    return f"try_divide({_variance_numerator(count, total, sum_squares)}, {count} * ({count} - 1D))"


def deviation(count: str, total: str, sum_squares: str, scale: int) -> str:
    """Compute the sample standard deviation from sums in integer units of ``10 ** -scale``.

    Returns null for fewer than two values.
    """
    return round_to_scale(
        f"{_rounded_sqrt(sample_variance(count, total, sum_squares))} * {power_of_ten(-scale)}",
        scale,
    )


def mean_stddev_ratio(count: str, total: str, sum_squares: str, scale: int) -> str:
    """Divide the unrounded mean by the unrounded sample standard deviation, returning null for zero variance."""
    squared_ratio = f"try_divide(1e{2 * scale} * pow({total}, 2) * ({count} - 1), {count} * {_variance_numerator(count, total, sum_squares)})"
    return round_to_scale(
        f"if({total} < 0, -1, 1) * {_rounded_sqrt(squared_ratio)} * {power_of_ten(-scale)}",
        scale,
    )


def _variance_numerator(count: str, total: str, sum_squares: str) -> str:
    # Subtract as decimals before casting to double to avoid catastrophic cancellation.
    return f"cast({count} * {sum_squares} - {total} * {total} as double)"


def _rounded_sqrt(value: str) -> str:
    return f"floor(sqrt({value}) + 0.5D)"

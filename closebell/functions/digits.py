"""Exact arithmetic on the decimal representation of doubles, rounded half away from zero to four decimal places.

In binary floating point, 10.00005 - 10 is slightly below the tie and would round down. Prices in the typical range
fit a single decimal type. Other values are first scaled to integers by a power of ten, which is slower but equally
exact. The functions take and return Spark SQL expression strings; null or infinite inputs return null.
"""

# Fits all 17 significant digits of any double from 1e-7 to 1e11, with headroom to subtract and scale without rounding.
_PRICE_TYPE = "decimal(35,24)"


def as_decimal(value: str) -> str:
    """Cast a price to a decimal without losing digits, returning null outside the range of ``_PRICE_TYPE``."""
    return f"if({value} = 0 or abs({value}) >= 1e-7, try_cast({value} as {_PRICE_TYPE}), null)"


def difference(left: str, right: str, left_decimal: str, right_decimal: str) -> str:
    """Compute ``left - right``. Each operand is passed both as a double and as its :func:`as_decimal` value."""
    fallback = _let(
        "places",
        _common_scale(left, right),
        _round_scaled_integer(_scaled_difference(left, right), "-places"),
    )
    return f"coalesce(double(round({left_decimal} - {right_decimal}, 4)), {_if_finite(left, right, fallback)})"


def percent_change(first: str, last: str, first_decimal: str, last_decimal: str) -> str:
    """Compute ``(last - first) / first * 100``, returning null if ``first`` is 0.

    Each operand is passed both as a double and as its :func:`as_decimal` value.
    """
    # Integer division truncates the quotient, so the result is rounded only once, in the last step.
    fast_path = f"double(round((({last_decimal} - {first_decimal}) * 10000000 div {first_decimal}) * 0.00001, 4))"
    quotient = """concat(
        if(sign(change) = -sign(base), '-', ''), abs(change) div abs(base),
        lpad(abs(change) % abs(base) * 1000000000000000000BD div abs(base), 18, '0'))"""
    fallback = _round_scaled_integer(quotient, "base_places - places - 16")
    fallback = _let(
        "base",
        f"cast({_to_scaled_integer(first, 'base_places')} as decimal(20,0))",
        fallback,
    )
    fallback = _let(
        "base_places",
        f"18 - {_order_of_magnitude(first)}",
        _let("change", _scaled_difference(last, first), fallback),
    )
    return f"""
        case when {first} = 0 then null
             when {first_decimal} + {last_decimal} is not null and abs({last} / {first}) < 1e11 then {fast_path}
             else {_if_finite(first, last, _let("places", _common_scale(first, last), fallback))} end"""


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _if_finite(left: str, right: str, value: str) -> str:
    return f"if(abs({left}) < double('inf') and abs({right}) < double('inf'), {value}, null)"


def _order_of_magnitude(value: str) -> str:
    return f"int(floor(log10(abs({value}))))"


def _common_scale(left: str, right: str) -> str:
    return f"33 - {_order_of_magnitude(f'greatest(abs({left}), abs({right}))')}"


def _scaled_difference(left: str, right: str) -> str:
    return (
        f"{_to_scaled_integer(left, 'places')} - {_to_scaled_integer(right, 'places')}"
    )


def _shortest_repr(value: str) -> str:
    """Return the shortest scientific-notation string that round-trips to ``value``.

    Java's formatter rounds digits that are already rounded, so a truncated 16-digit candidate is also tried.
    """
    repr_15, repr_16, repr_17 = (
        f"format_string('%.{scale}e', {value})" for scale in (14, 15, 16)
    )
    truncated = f"regexp_replace({repr_17}, '.e', 'e')"
    return f"filter(array({repr_15}, {repr_16}, {truncated}, {repr_17}), form -> double(form) = {value})[0]"


def _to_scaled_integer(value: str, scale: str) -> str:
    """Return ``value * 10 ** scale`` as an integer whose last (sticky) digit only encodes the remainder's sign."""
    shifted = (
        f"if({value} = 0, '0', concat(parts[0], 'e', int(parts[1]) + {scale} - 1))"
    )
    scaled_str = _let("parts", f"split({_shortest_repr(value)}, 'e')", shifted)
    rounded = "cast(digits as decimal(35,0))"
    return _let(
        "digits",
        scaled_str,
        f"cast({rounded} * 10 + int(sign(double(digits) - double({rounded}))) as decimal(36,0))",
    )


def _round_scaled_integer(digits: str, exponent: str) -> str:
    """Round ``digits * 10 ** exponent`` to four decimal places.

    A double with more than 34 integer digits has no fractional part, so it needs no rounding.
    """
    rounded = "coalesce(double(try_cast(written as decimal(38,4))), double(written))"
    return _let("written", f"concat({digits}, 'e', {exponent})", rounded)

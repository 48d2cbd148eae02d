"""Parse raw string values into text, dates and numbers. Unparseable values return null instead of raising.

The functions take and return Spark SQL expression strings, so they can be composed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# All characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def trim_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    # Fast path: btrim with a character set is slow, and most values start and end with visible ASCII.
    is_trimmed = " and ".join(
        f"{edge} >= '!' and {edge} < '~'" for edge in (expr, f"substring({expr}, -1)")
    )
    return f"if({is_trimmed}, {expr}, btrim({expr}, '{WHITESPACE}'))"


def text(expr: str) -> str:
    """Return the trimmed value, or null if it is blank."""
    return f"nullif({trim_whitespace(expr)}, '')"


def parse_iso_date(expr: str) -> str:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return f"try_cast({_extract_full_match(expr, _ISO_DATE_PATTERN)} as date)"


def extract_numeric_string(expr: str) -> str:
    """Return the trimmed value if it is a decimal number such as ``12.7`` or ``2.5e+09``, otherwise empty or null.

    A plain Spark cast would also accept ``nan``, ``inf``, ``1d`` and non-ASCII digits.
    """
    return _extract_full_match(expr, _NUMBER_PATTERN)


def all_plain_numeric(exprs: Sequence[str]) -> str:
    """Check with a single regex match whether all values are plain numeric strings.

    Most values are, and :func:`extract_numeric_string` would return them unchanged.
    """
    concat_args = ", ".join(f"{expr}, ' '" for expr in exprs)
    return rf"concat({concat_args}) rlike r'\A(?:-?+[0-9]++\.?+[0-9]*+ ){{{len(exprs)}}}\z'"


def parse_double(numeric_str: str) -> str:
    """Cast the output of :func:`extract_numeric_string` to a double."""
    return f"try_cast({numeric_str} as double)"


def parse_decimal(numeric_str: str, decimal_type: str) -> str:
    """Cast the output of :func:`extract_numeric_string` directly to a decimal.

    Rounds half away from zero and returns null on overflow.
    """
    # The decimal parser rejects "0e50" and is very slow on "1e-999999", so replace such values with 0 first.
    is_near_zero = (
        f"{_has_exponent(numeric_str)} and abs({parse_double(numeric_str)}) < 1e-30"
    )
    return f"try_cast(if({is_near_zero}, '0', {numeric_str}) as {decimal_type})"


def parse_bigint(numeric_str: str) -> str:
    """Truncate the output of :func:`extract_numeric_string` toward zero to a ``bigint``; null on overflow."""
    integer_part = f"try_cast(if({_has_exponent(numeric_str)}, null, substring_index({numeric_str}, '.', 1)) as bigint)"
    return f"coalesce({integer_part}, try_cast({parse_decimal(numeric_str, 'decimal(38,19)')} as bigint))"


def select_without_inlining(df: DataFrame, *exprs: str) -> DataFrame:
    """Like ``selectExpr``, but prevent Catalyst from inlining expensive expressions into downstream filters.

    Predicate pushdown copies a column's expression into every later filter on it. For parsed columns, this repeats
    the parsing many times and makes the generated method too large for the JVM to compile. Expressions are not
    inlined through a generator, so a single-row generator serves as an optimization barrier.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(exprs)})))")


def _has_exponent(numeric_str: str) -> str:
    return f"(contains({numeric_str}, 'e') or contains({numeric_str}, 'E'))"


def _extract_full_match(expr: str, pattern: str) -> str:
    return rf"regexp_extract({expr}, r'\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z', 1)"

"""Reusable report measures, each defined once and computed with two-phase aggregation.

Facts are first pre-aggregated by their own keys. Only those few partial rows are joined to the dimensions and merged
into the final result. The stock dimension grows with the facts and may be too large to broadcast. Pre-aggregation
avoids shuffling the facts for that join, and a skewed stock with a third of all rows is reduced within each scan task::

    measures = Measures(num_stocks=distinct("symbol"), avg_close=mean(CLOSE, 2))
    star(wh, wh.facts, measures, STOCK, SECTOR).groupBy("sector_name").agg(*measures.final)
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions import exact

OPEN = "open_price"
HIGH = "high_price"
LOW = "low_price"
CLOSE = "close_price"
VOLUME = "volume"
RETURN = "daily_return_pct"
SPREAD = "high_low_spread"

# Units for reporting volumes, as powers of ten.
MILLIONS = 6
BILLIONS = 9

_DECIMAL_SCALE = 4
_LIMB_DIGITS = 6
_DATE_BITS = 16
_KEY_BITS = 47


@dataclass(frozen=True)
class Measure:
    """A final SQL aggregate expression and the partial aggregates it depends on.

    ``parts`` maps each partial column to its aggregate expression over facts and its merge function. ``refinements``
    are additional grouping expressions required for those aggregates to be correct.
    """

    sql: str
    parts: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    refinements: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.sql


class Measures:
    """A report's measures, keyed by output column name."""

    def __init__(self, **measures: Measure):
        self._measures = measures

    @property
    def names(self) -> list[str]:
        return list(self._measures)

    @property
    def parts(self) -> list[str]:
        """The names of the partial aggregate columns for these measures."""
        return list(derive_measure("", *self._measures.values()).parts)

    def partial(self, facts_df: DataFrame, *keys: Column | str) -> DataFrame:
        """Run the first phase: compute partial aggregates per key. Aggregates shared by measures are computed once.

        If ``facts_df`` already holds partial aggregates at a finer grain, they are merged.
        """
        combined = derive_measure("", *self._measures.values())
        if set(combined.parts) <= set(facts_df.columns):
            agg_exprs = [
                f"{merge_func}({name}) as {name}"
                for name, (_, merge_func) in combined.parts.items()
            ]
        else:
            agg_exprs = [
                f"{partial_expr} as {name}"
                for name, (partial_expr, _) in combined.parts.items()
            ]
            keys = (*keys, *map(F.expr, combined.refinements))
        return facts_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))

    @property
    def final(self) -> list[Column]:
        """The second-phase expressions, which merge partial aggregates into final values."""
        return [
            F.expr(f"{measure} as `{name}`") for name, measure in self._measures.items()
        ]

    def by(self, facts_df: DataFrame, *keys: str) -> DataFrame:
        """Run both aggregation phases, grouping by keys already present in the facts."""
        return self.partial(facts_df, *keys).groupBy(*keys).agg(*self.final)


def part(name: str, partial_expr: str, merge_func: str) -> Measure:
    """Define a mergeable aggregate: ``partial_expr`` runs over the facts and ``merge_func`` combines the results."""
    return Measure(f"{merge_func}(_{name})", {f"_{name}": (partial_expr, merge_func)})


def derive_measure(sql: str, *inputs: Measure) -> Measure:
    """Build a measure whose ``sql`` depends on the ``inputs`` measures."""
    parts = {
        name: agg_spec for measure in inputs for name, agg_spec in measure.parts.items()
    }
    return Measure(
        sql,
        parts,
        tuple(dict.fromkeys(key for measure in inputs for key in measure.refinements)),
    )


def rows() -> Measure:
    """Count the fact rows."""
    count = part("rows", "count(*)", "sum")
    return derive_measure(f"coalesce({count}, 0)", count)


def count_where(name: str, condition: str) -> Measure:
    """Count the facts that match a condition."""
    count = part(name, f"count_if({condition})", "sum")
    return derive_measure(f"coalesce({count}, 0)", count)


def values(column: str) -> Measure:
    """Count the non-null values."""
    return part(f"count_{column}", f"count({column})", "sum")


def min_or_max(agg_func: Literal["min", "max"], column: str) -> Measure:
    """Return the minimum or maximum value, unrounded."""
    return part(f"{agg_func}_{column}", f"{agg_func}({column})", agg_func)


def distinct(column: str) -> Measure:
    """Compute the exact distinct count of a key or dimension attribute."""
    return Measure(f"count(distinct {column})")


def total(
    column: str, scale: int, unit_exponent: int = 0, precision: int = 28
) -> Measure:
    """Compute the sum in units of ``10 ** unit_exponent``."""
    scaled_sum = _sum(column)
    total_expr = f"cast({scaled_sum} as decimal(28,0)) * {exact.power_of_ten(-_places(column) - unit_exponent)}"
    return derive_measure(
        exact.round_to_scale(total_expr, scale, precision), scaled_sum
    )


def mean(column: str, scale: int, unit_exponent: int = 0) -> Measure:
    """Compute the mean in units of ``10 ** unit_exponent``."""
    scaled_sum, count = _sum(column), values(column)
    return derive_measure(
        exact.mean(scaled_sum.sql, count.sql, scale, -_places(column) - unit_exponent),
        scaled_sum,
        count,
    )


def unrounded_mean(column: str) -> Measure:
    """Compute the mean as a double for further arithmetic. It uses the exact sum, so equal means compare equal."""
    scaled_sum, count = _sum(column), values(column)
    return derive_measure(
        f"try_divide(double({scaled_sum}), {count}) / 1e{_places(column)}",
        scaled_sum,
        count,
    )


def mean_volume() -> Measure:
    """Compute the mean volume in whole shares."""
    volume_sum, count = _sum(VOLUME), values(VOLUME)
    return derive_measure(
        f"bigint({exact.mean(volume_sum.sql, count.sql, 0, precision=19)})",
        volume_sum,
        count,
    )


def rounded_max(column: str) -> Measure:
    """Return the maximum value, rounded to two decimal places."""
    max_value = min_or_max("max", column)
    return derive_measure(exact.round_to_scale(max_value.sql, 2), max_value)


def rounded_min(column: str) -> Measure:
    """Return the minimum value, rounded to two decimal places."""
    min_value = min_or_max("min", column)
    return derive_measure(exact.round_to_scale(min_value.sql, 2), min_value)


def earliest(column: str) -> Measure:
    """Return the first non-null value by date and load order, as the ``value`` field of a sortable struct."""
    return _first_or_last_value("min", column)


def latest(column: str) -> Measure:
    """Return the last non-null value; see :func:`earliest`."""
    return _first_or_last_value("max", column)


def price_return() -> Measure:
    """Compute the percent change from the first close to the last; null if the first close is 0."""
    first_close = earliest(CLOSE)
    last_close = latest(CLOSE)
    return derive_measure(
        exact.percent_change(f"{first_close}.value", f"{last_close}.value"),
        first_close,
        last_close,
    )


def volatility() -> Measure:
    """Compute the sample standard deviation of daily returns, rounded to four decimal places."""
    moments = _return_moments()
    return derive_measure(exact.deviation(*map(str, moments), _DECIMAL_SCALE), *moments)


def unrounded_volatility() -> Measure:
    """Compute :func:`volatility` as an unrounded double for further arithmetic. It is exactly 0 for constant returns."""
    moments = _return_moments()
    return derive_measure(
        f"sqrt({exact.sample_variance(*map(str, moments))}) / 1e{_DECIMAL_SCALE}",
        *moments,
    )


def sharpe_proxy() -> Measure:
    """Compute mean daily return divided by volatility, with no risk-free rate or annualization."""
    moments = _return_moments()
    return derive_measure(exact.mean_stddev_ratio(*map(str, moments), 4), *moments)


def relative_spread() -> Measure:
    """Compute the mean high-low spread as a percentage of the close, to two decimal places. Zero closes are excluded."""
    ratio_sum = part(
        "relative_spread", f"sum(try_divide({SPREAD} * 100, {CLOSE}))", "sum"
    )
    count = count_where("relative_spreads", f"{SPREAD} is not null and {CLOSE} != 0")
    # Each quotient has 17 decimal places. Rounding their mean to 13 first removes the division error, so that
    # a mean that is an exact tie rounds correctly.
    return derive_measure(
        exact.round_to_scale(
            f"round(try_divide(cast({ratio_sum} as decimal(38,15)), {count}), 13)", 2
        ),
        ratio_sum,
        count,
    )


def day_bits() -> Measure:
    """Encode the days of a month that have facts as a bitmask, mergeable with bitwise OR."""
    return part("day_bits", "bit_or(shiftleft(1L, date_key % 100))", "bit_or")


def rising() -> Measure:
    """Count the facts with a positive return."""
    return count_where("rising", f"{RETURN} > 0")


def falling() -> Measure:
    """Count the facts with a negative return."""
    return count_where("falling", f"{RETURN} < 0")


def positive_return_pct() -> Measure:
    """Compute the percentage of facts with a positive return. The denominator includes zero and null returns."""
    positive_count, total_count = rising(), rows()
    return derive_measure(
        exact.mean(f"{positive_count} * 100", total_count.sql, 1),
        positive_count,
        total_count,
    )


def _places(column: str) -> int:
    return 0 if column == VOLUME else _DECIMAL_SCALE


def _to_scaled_int(column: str) -> str:
    # Prices have at most twelve digits, so casting through a double is lossless.
    return (
        column
        if column == VOLUME
        else f"bigint(rint(double({column}) * 1e{_DECIMAL_SCALE}))"
    )


def _sum(column: str) -> Measure:
    return _overflow_safe_sum(
        column, _to_scaled_int(column), limbs=3 if column == VOLUME else 2
    )


def _return_moments() -> tuple[Measure, Measure, Measure]:
    return (
        values(RETURN),
        _sum(RETURN),
        _overflow_safe_sum(
            "squares", f"{_to_scaled_int(RETURN)} * {_to_scaled_int(RETURN)}", limbs=3
        ),
    )


def _overflow_safe_sum(name: str, value_expr: str, limbs: int) -> Measure:
    """Compute the exact sum of a ``bigint`` expression as a decimal.

    A plain ``bigint`` sum of volumes overflows on a large table, and a decimal sum takes twice as long per row.
    Summing each six-digit group (limb) separately stays within 64 bits for trillions of rows.
    """
    limb_sums, terms = [], []
    for limb in range(limbs):
        weight = 10 ** (_LIMB_DIGITS * limb)
        limb_expr = f"{value_expr} div {weight}" if limb else value_expr
        limb_expr = (
            limb_expr if limb == limbs - 1 else f"{limb_expr} % {10**_LIMB_DIGITS}"
        )
        limb_sums.append(part(f"sum{limb}_{name}", f"sum({limb_expr})", "sum"))
        terms.append(f"{limb_sums[-1]} * {weight}BD" if limb else limb_sums[-1].sql)
    return derive_measure(f"({' + '.join(terms)})", *limb_sums)


def _first_or_last_value(agg_func: Literal["min", "max"], column: str) -> Measure:
    """Return the first or last non-null value, ordered by ``date_key`` and ``price_key``.

    Comparing (date, key) structs would make Spark sort all facts, whereas a ``bigint`` allows a hash aggregate.
    The low bits of both keys are packed into one ``bigint``. The high bits, which rarely vary, become grouping keys.
    """
    date_high_bits = f"shiftright(date_key, {_DATE_BITS})"
    key_high_bits = f"shiftright(price_key, {_KEY_BITS})"
    low_bits = f"shiftleft(bigint(date_key & {2**_DATE_BITS - 1}), {_KEY_BITS}) | (price_key & {2**_KEY_BITS - 1})"
    sort_key = f"if({column} is null, null, {low_bits})"
    partial_expr = f"""if({agg_func}({sort_key}) is null, null, struct(
        shiftleft({date_high_bits}, {_DATE_BITS}) | int(shiftright({agg_func}({sort_key}), {_KEY_BITS})) as date_key,
        shiftleft({key_high_bits}, {_KEY_BITS}) | ({agg_func}({sort_key}) & {2**_KEY_BITS - 1}) as price_key,
        {agg_func}_by({column}, {sort_key}) as value))"""
    measure = part(f"{agg_func}_dated_{column}", partial_expr, agg_func)
    return replace(
        measure,
        refinements=(f"{date_high_bits} as _dates", f"{key_high_bits} as _keys"),
    )

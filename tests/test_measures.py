"""Tests for exact aggregates, checked against arbitrary-precision arithmetic."""

import random
import statistics
from decimal import ROUND_HALF_UP, Decimal, localcontext

from closebell.functions import exact
from closebell.reports import measures as m
from closebell.reports.measures import BILLIONS, CLOSE, RETURN, VOLUME, Measures
from closebell.sources.literals import create_literal_df
from tests.support import rows


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def test_mean_just_below_tie_avoids_double_rounding(spark):
    facts_df = spark.range(20_001).selectExpr(
        f"cast(if(id = 0, 1, 0) as decimal(8,4)) as {RETURN}"
    )
    assert rows(Measures(mean=m.mean(RETURN, 4)).by(facts_df)) == [("0.0000",)]


def test_volume_aggregates_do_not_overflow_64_bits(spark):
    facts_df = spark.range(1000).selectExpr(f"{2**63 - 1}L as {VOLUME}")
    measures = Measures(
        total=m.total(VOLUME, 0),
        billions=m.total(VOLUME, 2, BILLIONS),
        mean=m.mean_volume(),
    )
    assert rows(measures.by(facts_df)) == [
        (str(1000 * (2**63 - 1)), "9223372036854.78", 2**63 - 1)
    ]


def test_high_precision_decimal_division_rounds_once(spark):
    operands_df = spark.sql(
        "values (4999999999999999999999999BD, 1e31BD), (5BD, 1e7BD), (-5BD, 1e7BD), (1BD, 0BD)"
    )
    quotients_df = operands_df.selectExpr(
        exact.divide_decimals("col1", "cast(col2 as decimal(38,0))", 6)
    )
    assert rows(quotients_df) == [("0.000000",), ("0.000001",), ("-0.000001",), (None,)]


def test_grouped_aggregates_match_arbitrary_precision_results(spark):
    rng = random.Random(3)

    def random_decimal(digits: int) -> Decimal:
        bound = rng.choice([2, 2, 2, 100, 10**digits - 1])
        return Decimal(rng.randint(-bound, bound)).scaleb(-4)

    groups = [
        [(random_decimal(8), random_decimal(12)) for _ in range(rng.randint(1, 5))]
        for _ in range(3000)
    ]
    facts_df = create_literal_df(
        spark,
        f"key int, {RETURN} decimal(8,4), {CLOSE} decimal(12,4)",
        [
            {"key": key, RETURN: a, CLOSE: b}
            for key, group in enumerate(groups)
            for a, b in [*group, (None, None)]
        ],
    )
    measures = Measures(
        close=m.mean(CLOSE, 2),
        mean=m.mean(RETURN, 4),
        risk=m.volatility(),
        sharpe=m.sharpe_proxy(),
    )
    with localcontext(prec=60):
        for key, mean_close, mean_return, volatility, sharpe in measures.by(
            facts_df.repartition(7), "key"
        ).collect():
            returns, closes = zip(*groups[key])
            stddev = statistics.stdev(returns) if len(returns) > 1 else None
            assert mean_close == round_half_up(statistics.mean(closes), 2)
            assert mean_return == round_half_up(statistics.mean(returns), 4)
            assert volatility == (None if stddev is None else round_half_up(stddev, 4))
            assert sharpe == (
                round_half_up(statistics.mean(returns) / stddev, 4) if stddev else None
            )


def test_earliest_and_latest_order_by_date_then_key_across_full_ranges(spark):
    rng = random.Random(4)
    date_keys = [
        -(2**31),
        -1,
        0,
        2**16 - 1,
        2**16,
        20250623,
        20250624,
        20250625,
        2**31 - 1,
    ]
    price_keys = [
        -(2**63),
        -(2**47) - 1,
        -1,
        0,
        1,
        2**47 - 1,
        2**47,
        2**47 + 1,
        2**63 - 1,
    ]
    groups = [
        [
            (rng.choice(date_keys), key, rng.choice([None, Decimal(key % 97)]))
            for key in rng.sample(price_keys, 4)
        ]
        for _ in range(500)
    ]
    columns = ("series", "date_key", "price_key", CLOSE)
    facts_df = create_literal_df(
        spark,
        f"series int, date_key int, price_key bigint, {CLOSE} decimal(12,4)",
        [
            dict(zip(columns, (series_id, *bar)))
            for series_id, group in enumerate(groups)
            for bar in group
        ],
    )
    for series_id, *first_and_last in (
        Measures(first=m.earliest(CLOSE), last=m.latest(CLOSE))
        .by(facts_df, "series")
        .collect()
    ):
        non_null_bars = [bar for bar in groups[series_id] if bar[2] is not None]
        assert first_and_last == [
            min(non_null_bars, default=None),
            max(non_null_bars, default=None),
        ]

"""Tests for company version validity intervals, checked against a brute-force daily lookup."""

import random
from datetime import date, timedelta

from closebell.functions import dates
from closebell.operators.versions import build_validity_intervals
from closebell.sources.literals import create_literal_df

STOCK_VERSION_SCHEMA = "symbol string, stock_key long, industry string, effective_from date, effective_to date"
CALENDAR_DAYS = (dates.CALENDAR_END - dates.CALENDAR_START).days + 1


def day(offset: int) -> date:
    return dates.CALENDAR_START + timedelta(offset)


def test_intervals_match_brute_force_for_contiguous_nested_and_overlapping_versions(
    spark,
):
    rng = random.Random(0)
    histories = {
        "SOUND": [(start, start + 6) for start in range(0, 700, 7)],
        "NESTED": [(2000 - half_width, 2000 + half_width) for half_width in range(100)],
        "NEVER_CLOSED": [(start, 99_999) for start in range(-50, 5000, 101)],
        "TANGLED": [
            (start, start + rng.randint(-3, 90))
            for start in rng.choices(range(-40, 900, 9), k=120)
        ],
        "WHOLE": [(0, CALENDAR_DAYS - 1)],
        "EDGES": [
            (0, 0),
            (1024, 2047),
            (4095, 4096),
            (CALENDAR_DAYS - 1, CALENDAR_DAYS - 1),
        ],
    }
    versions, expected = [], {}
    for symbol, history in histories.items():
        for start, key, end in sorted(
            (start, key, end) for key, (start, end) in enumerate(history)
        ):
            versions.append(
                {
                    "symbol": symbol,
                    "stock_key": key,
                    "effective_from": day(start),
                    "effective_to": day(end),
                }
            )
            expected |= {
                (symbol, day(offset)): key
                for offset in range(max(start, 0), min(end + 1, CALENDAR_DAYS))
            }

    actual = [
        (
            (interval.symbol, interval.valid_from + timedelta(offset)),
            interval.valid_stock_key,
        )
        for interval in build_validity_intervals(
            create_literal_df(spark, STOCK_VERSION_SCHEMA, versions), ["industry"]
        ).collect()
        for offset in range((interval.valid_until - interval.valid_from).days)
    ]
    assert sorted(actual) == sorted(expected.items())

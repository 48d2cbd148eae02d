"""Tests for the study and audit reports, using series small enough to verify by hand."""

from datetime import date

import pytest

from closebell import Warehouse
from closebell.reports import audits, studies, verification
from tests.support import TODAY, collect_sorted_rows, fact, rows, stock, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    def build_warehouse(stocks: list[dict], facts: list[dict]) -> Warehouse:
        return Warehouse.open(
            spark, write_tables(tmp_path, dim_stock=stocks, fact_stock_prices=facts)
        )

    return build_warehouse


def series(stock_key: int, measure: str, values: dict[int, object]) -> list[dict]:
    return [
        fact(stock_key * 10**8 + date_key, stock_key, date_key, **{measure: value})
        for date_key, value in values.items()
    ]


def test_enclosing_version_is_valid_again_after_nested_version_ends(warehouse):
    def make_version(stock_key: int, effective_from: date, effective_to: date) -> dict:
        return stock(
            stock_key,
            "AAA",
            effective_from=effective_from,
            effective_to=effective_to,
            is_current=False,
        )

    versions = [
        make_version(1, date(2024, 1, 1), date(2024, 12, 31)),
        make_version(2, date(2024, 3, 1), date(2024, 3, 31)),
        make_version(3, date(2024, 3, 1), date(2024, 3, 10)),
        make_version(4, date(2024, 8, 1), date(2024, 7, 1)),
    ]
    expected_stock_keys = {
        20231231: None,
        20240229: 1,
        20240310: 3,
        20240311: 2,
        20240401: 1,
        20240801: 1,
        20250101: None,
    }
    wh = warehouse(
        versions, [fact(date_key, 1, date_key) for date_key in expected_stock_keys]
    )
    assert (
        dict(rows(studies.point_in_time_bars(wh), "price_key", "valid_stock_key"))
        == expected_stock_keys
    )
    assert rows(audits.version_history_audit(wh)) == [("AAA", 4, 0, 3, 0, 0, 1)]
    strict_results_df = verification.run_checks(wh, verification.strict_checks(), TODAY)
    assert dict(rows(strict_results_df, "check_name", "observed"))["no_overlap"] == 3


def test_drawdown_ties_resolve_to_earliest_and_recovery_requires_new_high(warehouse):
    tied_closes = {
        20200102: 10,
        20200103: 10,
        20200831: 5,
        20210104: 10,
        20220228: 20,
        20220301: 10,
    }
    slow_recovery_closes = {20200102: 3, 20200831: 2, 20220301: 4}
    rising_closes = {20200102: 1, 20200103: 2}
    wh = warehouse(
        [stock(1, "TIED"), stock(2, "SLOW"), stock(3, "RISING")],
        [
            bar
            for key, closes in enumerate(
                (tied_closes, slow_recovery_closes, rising_closes), 1
            )
            for bar in series(key, "adj_close_price", closes)
        ],
    )
    assert collect_sorted_rows(studies.drawdown_recovery(wh)) == [
        ("SLOW", date(2020, 1, 2), date(2020, 8, 31), "33.33", date(2022, 3, 1), False),
        ("TIED", date(2020, 1, 2), date(2020, 8, 31), "50.00", date(2022, 2, 28), True),
    ]


def test_coverage_gaps_are_counted_in_trading_days(warehouse):
    trading_days = [
        20240129,
        20240130,
        20240131,
        20240202,
        20240205,
        20240206,
        20240308,
    ]
    sparse_days = [20240129, 20240203, 20240205, 20240206]
    wh = warehouse(
        [stock(1, "FULL"), stock(2, "PATCHY"), stock(3, "NEVER", is_current=False)],
        series(1, "volume", dict.fromkeys(trading_days, 1))
        + series(2, "volume", dict.fromkeys(sparse_days, 1)),
    )
    assert collect_sorted_rows(audits.symbol_coverage(wh)) == [
        ("FULL", True, 7, date(2024, 1, 29), date(2024, 3, 8), 0, 0, False),
        ("NEVER", False, 0, None, None, 0, 0, True),
        ("PATCHY", True, 3, date(2024, 1, 29), date(2024, 2, 6), 3, 3, True),
    ]


def test_volume_concentration_breaks_ties_by_symbol_and_deduplicates_daily_bars(
    warehouse,
):
    bars = [
        fact(1, 1, 20240102, volume=100),
        fact(2, 2, 20240102, volume=100),
        fact(3, 3, 20240102, volume=400),
    ]
    wh = warehouse(
        [stock(1, "B"), stock(2, "A"), stock(3, "C")],
        [*bars, fact(4, 1, 20240102, volume=9999)],
    )
    assert rows(studies.volume_concentration(wh).orderBy("volume_rank")) == [
        ("C", "400", 1, "66.666667", "66.666667", "4.00"),
        ("A", "100", 2, "16.666667", "83.333333", "1.00"),
        ("B", "100", 3, "16.666667", "100.000000", None),
    ]


def test_detects_stock_splits_and_ignores_dividends(warehouse):
    closes = {
        20240102: (100, 49),
        20240103: (100, 50),
        20240104: (51, 51),
        20240105: (510, 51),
    }
    bars = [
        fact(date_key, 1, date_key, close_price=close, adj_close_price=adj_close)
        for date_key, (close, adj_close) in closes.items()
    ]
    splits_df = studies.likely_splits(warehouse([stock(1, "AAA")], bars))
    assert collect_sorted_rows(splits_df, "full_date", "split_ratio") == [
        (date(2024, 1, 4), 2.0),
        (date(2024, 1, 5), 0.1),
    ]


def test_detects_conflicting_bars_and_derived_measure_mismatches(warehouse):
    non_conflicting_bars = [
        fact(1, 1, 20240102),
        fact(2, 1, 20240102),
        fact(3, 1, 20240104, price_change="1.0001"),
    ]
    wh = warehouse(
        [],
        [
            *non_conflicting_bars,
            fact(4, 1, 20240103),
            fact(5, 1, 20240103, close_price=12),
        ],
    )
    assert rows(audits.conflicting_bars(wh)) == [
        (1, 20240103, 2, 2, "11.0000", "12.0000")
    ]
    assert collect_sorted_rows(audits.derived_measure_mismatches(wh)) == [
        (5, "daily_return_pct", "10.0000", "20.0000"),
        (5, "price_change", "1.0000", "2.0000"),
    ]

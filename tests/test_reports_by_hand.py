"""Check reports against hand-computed expected values for eight synthetic facts.

Two keys share the sector name Tech, which has no current facts in 2023. One country has no region. The first fact
belongs to an expired stock version, the seventh falls on a Saturday, and the last matches no dimension row. Several
averages are rounding ties.
"""

from datetime import date

import pytest

from closebell import Warehouse
from closebell.operators import versions
from closebell.reports import analytics, audits, dashboard, lookups, studies, summaries
from closebell.reports.analytics import ALL_REGIONS, ALL_SECTORS, ALL_YEARS
from closebell.schemas import COMPANY_LINES, LOOKUP_KEYS
from closebell.sources.literals import create_literal_df
from tests.support import (
    TODAY,
    collect_sorted_rows,
    make_company_row,
    fact,
    approx_row,
    rows,
    stock,
    write_tables,
)

EXPIRED = {"is_current": False, "effective_to": date(2023, 12, 31)}
STOCKS = {
    1: stock(
        1, "AAA", sector_key=3, cap_tier_key=2, market_cap_tier="Large-cap", **EXPIRED
    ),
    2: stock(
        2, "AAA", market_cap_tier="Mega-cap", effective_from=date(2024, 1, 1), version=2
    ),
    3: stock(3, "BBB", **dict.fromkeys(LOOKUP_KEYS, 2), market_cap_tier="Large-cap"),
    4: stock(4, "CCC", sector_key=3, cap_tier_key=3),
}
BAR_VALUE_COLUMNS = (
    "close_price",
    "adj_close_price",
    "volume",
    "daily_return_pct",
    "high_low_spread",
)
BARS = [
    (1, 20230601, 8, 4, 1_000_000_000, 5, 2),
    (2, 20240102, 10.01, 10, 2_000_000, 1, 1),
    (2, 20240201, 12, 12, 600_000_000, -2, 3),
    (3, 20220301, 20, 20, 1_000_000, 0, 1),
    (3, 20240102, 10, 10, 1_005_000, 2.0001, 2),
    (4, 20230601, 40, 40, 5_000_000, -1, 2),
    (4, 20240106, 50, 50, 995_000, None, 1),
]
SECTORS = [
    {"sector_key": key, "sector_name": name}
    for key, name in enumerate(["Tech", "Tech", "Oil"], start=1)
]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory) -> Warehouse:
    facts = [
        fact(
            price_key,
            stock_key,
            date_key,
            **dict(zip(BAR_VALUE_COLUMNS, values)),
            **{name: STOCKS[stock_key][name] for name in LOOKUP_KEYS},
        )
        for price_key, (stock_key, date_key, *values) in enumerate(BARS, start=1)
    ]
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        fact_stock_prices=[
            *facts,
            fact(8, 99, 20250230, **dict.fromkeys(LOOKUP_KEYS, 77), close_price=1000),
        ],
        dim_stock=STOCKS.values(),
        dim_sector=SECTORS,
        dim_market_cap_tier=[
            {"cap_tier_key": 1, "tier_name": "Mega-cap", "min_market_cap": 200 * 10**9},
            {
                "cap_tier_key": 2,
                "tier_name": "Large-cap",
                "min_market_cap": 10**10,
                "max_market_cap": 200 * 10**9,
            },
            {"cap_tier_key": 3, "tier_name": "Unknown"},
        ],
        dim_country=[
            {
                "country_key": 1,
                "country_code": "USA",
                "country_name": "United States",
                "region": "Americas",
            },
            {"country_key": 2, "country_code": "NOW", "country_name": "Nowhere"},
        ],
        dim_exchange=[
            {
                "exchange_key": 1,
                "exchange_code": "NYSE",
                "exchange_name": "New York",
                "country": "USA",
            },
            {"exchange_key": 2, "exchange_code": "LSE", "exchange_name": "London"},
        ],
    )
    return Warehouse.open(spark, warehouse_dir)


def test_monthly_sector_volume(wh):
    assert rows(analytics.monthly_sector_volume(wh)) == [
        (2023, 6, "June", "Oil", "5.00", 5_000_000, 1),
        (2024, 1, "January", "Tech", "3.01", 1_502_500, 2),
        (2024, 2, "February", "Tech", "600.00", 600_000_000, 1),
    ]


def test_most_volatile_stocks(wh):
    assert rows(analytics.most_volatile_stocks(wh)) == [
        (
            "AAA",
            "AAA Inc.",
            "Tech",
            "Mega-cap",
            "2.00",
            "17.50",
            "2.1213",
            "12.00",
            "9.00",
        ),
        (
            "BBB",
            "BBB Inc.",
            "Tech",
            "Large-cap",
            "1.50",
            "12.50",
            "1.4143",
            "12.00",
            "9.00",
        ),
        ("CCC", "CCC Inc.", "Oil", "Unknown", "1.50", "3.50", None, "12.00", "9.00"),
    ]


def test_year_over_year_change_is_null_after_missing_year(wh):
    assert rows(analytics.sector_year_over_year(wh)) == [
        ("Oil", 2023, "40.00", "-1.0000", "5", None),
        ("Oil", 2024, "50.00", None, "1", "25.00"),
        ("Tech", 2022, "20.00", "0.0000", "1", None),
        ("Tech", 2024, "10.67", "0.3334", "603", None),
    ]


def test_tier_risk_return(wh):
    assert rows(analytics.tier_risk_return(wh)) == [
        (
            "Mega-cap",
            "200.000000000",
            1,
            2,
            "-0.5000",
            "2.1213",
            "-0.2357",
            "301.00",
            "2.00",
        ),
        (
            "Large-cap",
            "10.000000000",
            1,
            2,
            "1.0001",
            "1.4143",
            "0.7071",
            "1.00",
            "1.50",
        ),
    ]


def test_quarterly_performance(wh):
    assert rows(analytics.quarterly_performance(wh)) == [
        (2024, "Q1", 3, 4, "20.50", "0.3334", "0.60", "1.75", 2, 1, "50.0")
    ]


def test_country_exchange_profile(wh):
    assert rows(analytics.country_exchange_profile(wh)) == [
        (
            "United States",
            "Americas",
            None,
            "NYSE",
            2,
            "28.00",
            "-0.6667",
            "152.00",
            "1.5275",
            4,
        ),
        ("Nowhere", None, None, "LSE", 1, "15.00", "1.0001", "1.00", "1.4143", 2),
    ]


def test_rollup(wh):
    assert rows(analytics.sector_year_rollup(wh).drop("return_volatility")) == [
        ("Oil", "2023", 1, "40.00", "-1.0000", "0.01"),
        ("Oil", "2024", 1, "50.00", None, "0.00"),
        ("Oil", ALL_YEARS, 2, "45.00", "-1.0000", "0.01"),
        ("Tech", "2022", 1, "20.00", "0.0000", "0.00"),
        ("Tech", "2024", 3, "10.67", "0.3334", "0.60"),
        ("Tech", ALL_YEARS, 4, "13.00", "0.2500", "0.60"),
        (ALL_SECTORS, ALL_YEARS, 6, "23.67", "0.0000", "0.61"),
    ]


def test_cube_distinguishes_null_region_from_all_regions_subtotal(wh):
    cube = rows(
        analytics.sector_year_region_cube(wh),
        "year",
        "sector",
        "region",
        "records",
        "num_stocks",
    )
    assert len(cube) == 20
    assert [row[1:] for row in cube if row[0] == ALL_YEARS] == [
        ("Oil", "Americas", 2, 1),
        ("Oil", ALL_REGIONS, 2, 1),
        ("Tech", "Americas", 2, 1),
        ("Tech", None, 1, 1),
        ("Tech", ALL_REGIONS, 3, 2),
        (ALL_SECTORS, "Americas", 4, 2),
        (ALL_SECTORS, None, 1, 1),
        (ALL_SECTORS, ALL_REGIONS, 5, 3),
    ]


def test_sector_daily_summary(wh):
    columns = "full_date sector_name num_stocks avg_close total_volume_millions avg_daily_return_pct return_volatility"
    assert collect_sorted_rows(
        summaries.sector_daily_summary(wh),
        *columns.split(),
        "positive_stocks",
        "negative_stocks",
    ) == [
        (date(2022, 3, 1), "Tech", 1, "20.00", "1.00", "0.0000", None, 0, 0),
        (date(2023, 6, 1), "Oil", 1, "40.00", "5.00", "-1.0000", None, 0, 1),
        (date(2024, 1, 2), "Tech", 2, "10.01", "3.01", "1.5001", "0.7072", 2, 0),
        (date(2024, 2, 1), "Tech", 1, "12.00", "600.00", "-2.0000", None, 0, 1),
    ]


def test_tier_quarterly_summary(wh):
    columns = "year market_cap_tier total_records cumulative_return_pct sharpe_ratio_proxy avg_close_price win_rate_pct"
    assert collect_sorted_rows(
        summaries.tier_quarterly_summary(wh), *columns.split()
    ) == [
        (2022, "Large-cap", 1, "0.00", None, "20.00", "0.0"),
        (2024, "Large-cap", 1, "2.00", None, "10.00", "100.0"),
        (2024, "Mega-cap", 2, "-1.00", "-0.2357", "11.01", "50.0"),
    ]


def test_kpis_count_fact_with_unmatched_date_but_exclude_it_from_averages(wh):
    assert rows(dashboard.kpis(wh, TODAY)) == [
        (8, 3, 2022, 2026, "0.8334", "21.43", "CCC", "25.00", 4)
    ]


def test_breakdowns_include_expired_stock_version(wh):
    assert rows(dashboard.exchange_breakdown(wh)) == [
        ("LSE", "London", None, 2, 1, "1.0001", "1.4143", "0.00"),
        ("NYSE", "New York", "USA", 5, 3, "0.7500", "3.0957", "1.61"),
    ]
    assert rows(dashboard.cap_tier_breakdown(wh)) == [
        ("Large-cap", 3, 2, "2.3334", "2.5166", "1.00"),
        ("Mega-cap", 2, 1, "-0.5000", "2.1213", "0.60"),
        ("Unknown", 2, 1, "-1.0000", None, "0.01"),
    ]


def test_company_changes(spark, wh):
    attributes_by_symbol = {
        "AAA": ("Tech", "3e11"),
        "BBB": ("Oil", "1e10"),
        "CCC": ("Oil", "0.5"),
        "DDD": (None, None),
    }
    company_rows = [
        make_company_row(row_id, symbol, TODAY, sector=sector, market_cap=market_cap)
        for row_id, (symbol, (sector, market_cap)) in enumerate(
            attributes_by_symbol.items()
        )
    ]
    snapshots_df = versions.company_snapshots(
        create_literal_df(spark, COMPANY_LINES.ddl, company_rows)
    )
    assert collect_sorted_rows(
        versions.detect_changes(snapshots_df, wh.stocks, wh.sectors).drop(
            "snapshot_date"
        )
    ) == [
        ("AAA", 2, "unchanged", False, False, False, False),
        ("BBB", 3, "changed", False, True, False, False),
        ("CCC", 4, "changed", False, False, False, True),
        ("DDD", None, "new", None, None, None, None),
    ]


def test_sector_performance_as_was(wh):
    assert collect_sorted_rows(studies.sector_performance_as_was(wh)) == [
        ("Oil", 2023, 2, 2, 1, "2.0000", "4.2426"),
        ("Oil", 2024, 1, 1, 0, None, None),
        ("Tech", 2022, 1, 1, 0, "0.0000", None),
        ("Tech", 2024, 3, 2, 0, "0.3334", "2.0817"),
    ]


def test_tier_transition_returns(wh):
    assert collect_sorted_rows(studies.tier_transition_returns(wh)) == [
        ("Large-cap", "Large-cap", 1, "-50.00", "-50.00"),
        ("Large-cap", "Mega-cap", 1, "50.00", "50.00"),
        ("Unknown", "Unknown", 1, "25.00", "25.00"),
    ]


def test_sector_volume_momentum(wh):
    assert collect_sorted_rows(studies.sector_volume_momentum(wh)) == [
        ("Oil", "2023-06", "1005000000", "100.00", None),
        ("Oil", "2024-01", "995000", "24.88", None),
        ("Tech", "2022-03", "1000000", "100.00", None),
        ("Tech", "2024-01", "3005000", "75.13", None),
        ("Tech", "2024-02", "600000000", "100.00", "19866.72"),
    ]


def test_volume_spike_market_moves(wh):
    assert collect_sorted_rows(studies.volume_spike_market_moves(wh)) == [
        (
            "AAA",
            date(2023, 6, 1),
            1_000_000_000,
            "5.0000",
            "0.0000",
            "2.0000",
            "1.5001",
        ),
        ("AAA", date(2024, 2, 1), 600_000_000, "-2.0000", "1.5001", "-2.0000", None),
    ]


def test_adjusted_total_return(wh):
    assert collect_sorted_rows(studies.adjusted_total_return(wh)) == [
        ("AAA", date(2023, 6, 1), date(2024, 2, 1), "50.00", "200.00", "150.00"),
        ("BBB", date(2022, 3, 1), date(2024, 1, 2), "-50.00", "-50.00", "0.00"),
        ("CCC", date(2023, 6, 1), date(2024, 1, 6), "25.00", "25.00", "0.00"),
    ]


@pytest.mark.parametrize("listed_keys", [1000, 1])
def test_lookups_match_all_surrogate_keys_for_a_name(wh, monkeypatch, listed_keys):
    monkeypatch.setattr("closebell.reports.star.MAX_LISTED_KEYS", listed_keys)
    assert rows(
        lookups.price_history(wh, "AAA", last=date(2024, 1, 2)),
        "price_key",
        "stock_key",
    ) == [(1, 1), (2, 2)]
    assert rows(lookups.price_history(wh, "aaa")) == []
    assert collect_sorted_rows(
        lookups.monthly_segment_summary(wh, sector="Tech", first=date(2024, 1, 1))
    ) == [
        (2024, 1, 2, 2, "3005000", "1.5001"),
        (2024, 2, 1, 1, "600000000", "-2.0000"),
    ]


def build_small_warehouse(spark, warehouse_dir, facts: list[dict]) -> Warehouse:
    stocks = [stock(1, "AAA"), stock(2, "BBB")]
    return Warehouse.open(
        spark,
        write_tables(
            warehouse_dir, fact_stock_prices=facts, dim_stock=stocks, dim_sector=SECTORS
        ),
    )


def test_seasonality_weights_stocks_equally_regardless_of_volume(spark, tmp_path):
    bars = [
        (1, 20240102, 100, 1),
        (1, 20240402, 300, 5),
        (2, 20240102, 9000, 3),
        (2, 20240402, 1000, 5),
    ]
    facts = [
        fact(key, *bar[:2], volume=bar[2], daily_return_pct=bar[3])
        for key, bar in enumerate(bars)
    ]
    assert collect_sorted_rows(
        studies.quarter_seasonality(build_small_warehouse(spark, tmp_path, facts))
    ) == [
        approx_row(("Tech", 1, 2, (0.5 + 1.8) / 2, 2**0.5)),
        approx_row(("Tech", 2, 2, (1.5 + 0.2) / 2, 0.0)),
    ]


def test_holding_returns_compound_only_over_consecutive_months(spark, tmp_path):
    date_keys = [
        *(20230015 + 100 * month for month in range(1, 13)),
        20240115,
        20240315,
        20240415,
    ]
    doubling_facts = [
        fact(index, 1, date_key, adj_close_price=2**index)
        for index, date_key in enumerate(date_keys)
    ]
    flat_facts_without_sector = [
        fact(100 + index, 2, date_key, sector_key=None)
        for index, date_key in enumerate(date_keys)
    ]
    returns_df = studies.sector_holding_returns(
        build_small_warehouse(
            spark, tmp_path, doubling_facts + flat_facts_without_sector
        ),
        years=1,
    )
    assert rows(returns_df.orderBy("month_start"))[-3:] == [
        ("Tech", date(2023, 12, 1), 1, 2.0, None, None),
        approx_row(("Tech", date(2024, 1, 1), 1, 2.0, 4096.0, 1.5**12)),
        ("Tech", date(2024, 4, 1), 1, 2.0, None, None),
    ]


def test_null_derived_measure_is_mismatch_unless_input_prices_are_null(spark, tmp_path):
    facts = [
        fact(1, 1, 20240102, price_change=None),
        fact(2, 1, 20240102, low_price=None),
        fact(3, 1, 20240102, low_price=None, high_low_spread=None, price_change=1.0001),
        fact(4, 1, 20240102, daily_return_pct=11),
    ]
    assert collect_sorted_rows(
        audits.derived_measure_mismatches(build_small_warehouse(spark, tmp_path, facts))
    ) == [
        (1, "price_change", None, "1.0000"),
        (2, "high_low_spread", "3.0000", None),
        (4, "daily_return_pct", "11.0000", "10.0000"),
    ]

"""Tests for reloading, upserting, appending and re-keying facts. The invalid rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from closebell import Store, Warehouse
from closebell.operators.facts import validate_bars, get_rejected_bars
from closebell.operators.keys import compute_content_digest
from closebell.plans import facts, maintenance, summaries
from closebell.plans.fact_files import get_max_keys
from closebell.plans.facts import LoadReport
from closebell.plans.onboarding import onboard_new_symbols
from closebell.reports import analytics, dashboard
from closebell.schemas import (
    COMPANY_LINES,
    FACTS,
    MEASURES,
    PRICE_LINES,
    QUARANTINE,
    RUN_LOG,
    STOCKS,
    UNKNOWN_SYMBOLS,
)
from closebell.sources.literals import create_literal_df
from tests.support import (
    LARGE_DATA_CONF,
    TODAY,
    collect_sorted_rows,
    make_company_row,
    fact,
    failing_write,
    make_price_row,
    rows,
    settings,
    stock,
    work_done,
    write_tables,
)

VALID_ROWS = [
    make_price_row(1, "AAA", "2021-05-05"),
    make_price_row(2, " AAA", "2021-05-06", volume="12.7", low="99"),
]
SKIPPED_ROWS = [
    make_price_row(3, "ZZZ", "2017-12-31"),
    make_price_row(4, "aaa", "2024-01-02", open=""),
]
INVALID_ROWS = [
    make_price_row(5, "AAA", "2024-01-02", open="nan"),
    make_price_row(6, "AAA", "2024-01-02", daily_return_pct="1e4"),
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    existing_facts = [
        fact(10, 1, 20230102),
        fact(11, 1, 20240102),
        fact(12, 1, 20240102, volume=5),
        fact(13, 1, 20250102),
    ]
    return Store(
        spark,
        write_tables(
            tmp_path, dim_stock=[stock(1, "AAA")], fact_stock_prices=existing_facts
        ),
    )


def lines(store: Store, *price_rows: dict):
    return create_literal_df(store.spark, PRICE_LINES.ddl, price_rows)


def test_reload_replaces_facts_and_quarantines_rejected_rows(store):
    report = facts.reload_facts(
        store, lines(store, *VALID_ROWS, *SKIPPED_ROWS, *INVALID_ROWS), TODAY
    )
    assert report == LoadReport(
        "loaded", 6, 2, 2, 1, 1, 2, 2, target_met=False, cleanup_ran=False
    )
    assert collect_sorted_rows(store.read(FACTS), "date_key", "volume") == [
        (20210505, 1000),
        (20210506, 12),
    ]
    assert collect_sorted_rows(store.read(QUARANTINE), "line_id", "open", "reason") == [
        (3, "10", "unknown_date"),
        (4, "", "unknown_symbol"),
        (5, "nan", "missing_measure"),
        (6, "10", "overflow"),
    ]
    assert rows(store.read(UNKNOWN_SYMBOLS)) == [
        ("aaa", 1, date(2024, 1, 2), date(2024, 1, 2), False)
    ]


def test_later_loads_append_to_quarantine_idempotently(store):
    facts.reload_facts(store, lines(store, *VALID_ROWS, *SKIPPED_ROWS), TODAY)
    for _ in range(2):
        facts.upsert_bars(store, lines(store, *VALID_ROWS, INVALID_ROWS[0]))
        summaries.append_bars(store, lines(store, SKIPPED_ROWS[0]))
        facts.reload_facts(
            store, lines(store, INVALID_ROWS[1]), TODAY, all_or_nothing=True
        )
        assert collect_sorted_rows(store.read(QUARANTINE), "line_id") == [
            (3,),
            (3,),
            (4,),
            (5,),
            (6,),
        ]
    assert store.read(QUARANTINE).select("delivery_id").distinct().count() == 4


def test_onboarding_backfills_pending_bars_exactly_once_after_failure(store):
    pending_rows = [
        make_price_row(7, " NEW", "2024-01-02"),
        make_price_row(8, "NEW", "2024-01-03", low=""),
        *VALID_ROWS,
        *SKIPPED_ROWS,
    ]
    companies = [
        make_company_row(1, "NEW", TODAY, sector="Mills"),
        make_company_row(2, "IDLE", TODAY, sector="Unwanted"),
    ]
    facts_before = collect_sorted_rows(store.read(FACTS), *FACTS.columns)

    def run_onboarding():
        companies_df = create_literal_df(store.spark, COMPANY_LINES.ddl, companies)
        return rows(
            onboard_new_symbols(store, lines(store, *pending_rows), companies_df).drop(
                "stock_key"
            )
        )

    with failing_write(FACTS.name):
        run_onboarding()
    assert run_onboarding() == [
        ("NEW", "NEW Inc.", "Mills", 1, date(2024, 1, 2), date(2024, 1, 2), "1000", 1)
    ]
    assert run_onboarding() == []
    assert collect_sorted_rows(store.read(FACTS), *FACTS.columns)[:-1] == facts_before
    assert collect_sorted_rows(store.read(STOCKS), "symbol", "version") == [
        ("AAA", 1),
        ("NEW", 1),
    ]
    assert collect_sorted_rows(Warehouse.of(store).sectors, "sector_name") == [
        ("Mills",)
    ]
    assert collect_sorted_rows(store.read(QUARANTINE), "line_id", "reason") == [
        (4, "unknown_symbol"),
        (8, "missing_measure"),
    ]


@pytest.mark.parametrize("all_or_nothing", [False, True])
def test_every_fourth_run_applies_retention(store, all_or_nothing):
    reports = [
        facts.reload_facts(store, lines(store, *VALID_ROWS), TODAY, all_or_nothing)
        for _ in range(5)
    ]
    assert [report.rows_stored - report.rows_expired for report in reports] == [
        2,
        2,
        2,
        1,
        2,
    ]
    assert collect_sorted_rows(
        store.read(RUN_LOG), "id", "rows_inserted", "cleanup_ran"
    ) == [(run_id, 2, run_id == 4) for run_id in range(1, 6)]


def test_all_or_nothing_fails_on_invalid_rows_but_allows_skipped_rows(store):
    facts_before = collect_sorted_rows(store.read(FACTS))
    failed_report = facts.reload_facts(
        store, lines(store, *VALID_ROWS, INVALID_ROWS[0]), TODAY, all_or_nothing=True
    )
    assert (
        failed_report.status,
        failed_report.rows_inserted,
        failed_report.rows_stored,
    ) == ("failed", 0, 4)
    assert (
        collect_sorted_rows(store.read(FACTS)) == facts_before
        and store.read(RUN_LOG).isEmpty()
    )

    loaded_report = facts.reload_facts(
        store, lines(store, *VALID_ROWS, *SKIPPED_ROWS), TODAY, all_or_nothing=True
    )
    assert (
        loaded_report.status,
        loaded_report.rows_stored,
        store.read(RUN_LOG).count(),
    ) == ("loaded", 2, 1)


@pytest.mark.parametrize("table", [FACTS.name, RUN_LOG.name, QUARANTINE.name])
def test_failed_reload_leaves_tables_unchanged(store, table):
    tables_before = dict(store.tables)
    with failing_write(table):
        facts.reload_facts(store, lines(store, *VALID_ROWS), TODAY)
    assert Store(store.spark, store.root).tables == tables_before


def test_reload_scans_input_once_and_valid_rows_twice_more(store):
    valid_df = lines(store, VALID_ROWS[1]).withColumn(
        "line_id", F.expr("explode(sequence(10L, 20009L))")
    )
    input_df = store.read(
        store.write(
            PRICE_LINES.name, valid_df.union(lines(store, *SKIPPED_ROWS, *INVALID_ROWS))
        )
    )
    with work_done(store.spark) as metrics:
        assert facts.reload_facts(store, input_df, TODAY).rows_inserted == 20_000
    assert 3 * 20_000 <= metrics["read"] < 3 * 20_000 + 100


def test_incremental_load_does_not_scan_existing_facts(store):
    existing_df = store.spark.range(5000).selectExpr(
        "id as price_key", "id % 70 as stock_key", "20210104 as date_key"
    )
    store.commit(store.write(FACTS.name, FACTS.conform(existing_df)))
    with work_done(store.spark) as metrics:
        change = facts.append_facts(
            store, *facts.prepare_incremental_load(store, lines(store, *VALID_ROWS))
        )
    store.commit(*change.tables, marks=change.marks)
    assert metrics["read"] < 100 and collect_sorted_rows(
        store.read(FACTS).filter("price_key >= 5000"), "price_key"
    ) == [(5000,), (5001,)]

    with work_done(store.spark) as metrics:
        assert get_max_keys(Store(store.spark, store.root)) == (5001, 69)
    assert not metrics
    maintenance.apply_retention(store, TODAY, years=1)
    assert store.read(FACTS).isEmpty() and get_max_keys(store) == (5001, 69)
    store.commit(
        store.appended(
            store.write(
                FACTS.name,
                FACTS.conform(existing_df.withColumn("price_key", F.lit(9000))),
            )
        )
    )
    assert get_max_keys(store) == (9000, 69)


def test_digest_depends_on_null_position_at_any_nesting_depth(spark):
    quote_arrays = [
        None,
        [],
        [None],
        [(None, None)],
        [(None, 5.0)],
        [(5.0, None)],
        [None, (5.0, None)],
        [(5.0, None), None],
    ]
    feed_rows = [
        {"low": 5.0},
        {"high": 5.0},
        *({"quotes": quotes} for quotes in quote_arrays),
    ]
    schema = "low double, high double, quotes array<struct<adj_close: double, volume: double>>"
    assert len(
        {
            compute_content_digest(create_literal_df(spark, schema, [row]))
            for row in feed_rows
        }
    ) == len(feed_rows)


def test_validation_allows_missing_optional_columns(store):
    required_only_df = lines(store, *VALID_ROWS, *INVALID_ROWS).drop(
        "adj_close", "price_change", "daily_return_pct", "high_low_spread"
    )
    assert rows(
        get_rejected_bars(validate_bars(required_only_df, store.read(STOCKS))),
        "line_id",
        "adj_close",
    ) == [(5, None)]


def test_upsert_rewrites_only_affected_files(store):
    maintenance.cluster_facts(store)
    files_before = set(store.read(FACTS).inputFiles())
    incoming_rows = [
        make_price_row(1, "AAA", "2024-01-02", volume="7"),
        make_price_row(2, "AAA", "2024-01-02"),
        *SKIPPED_ROWS,
    ]
    merged_df = facts.upsert_bars(
        store, lines(store, *incoming_rows, make_price_row(9, "AAA", "2026-01-02"))
    )

    assert collect_sorted_rows(merged_df, "date_key", "volume", "action") == [
        (20230102, 1000, "kept"),
        (20240102, 1000, "unchanged"),
        (20240102, 1000, "updated"),
        (20250102, 1000, "kept"),
        (20260102, 1000, "inserted"),
    ]
    assert all(
        "year=2024" in file
        for file in files_before - set(store.read(FACTS).inputFiles())
    )
    assert collect_sorted_rows(
        store.read(FACTS), *FACTS.columns
    ) == collect_sorted_rows(merged_df, *FACTS.columns)
    assert store.read(QUARANTINE).count() == 2


def test_upsert_too_large_to_broadcast_shuffles_few_unmatched_facts(spark, tmp_path):
    existing_facts = [fact(key, key, 20240102) for key in range(1, 3001)] + [
        fact(3001, 1, 20240102, volume=5)
    ]
    store = Store(
        spark,
        write_tables(
            tmp_path, dim_stock=[stock(1, "AAA")], fact_stock_prices=existing_facts
        ),
    )
    incoming_df = lines(
        store,
        make_price_row(1, "AAA", "2024-01-02"),
        make_price_row(2, "AAA", "2024-01-03"),
    )
    with settings(spark, LARGE_DATA_CONF), work_done(spark) as metrics:
        merged_df = facts.upsert_bars(store, incoming_df)
    assert metrics["shuffled"] < len(existing_facts) / 10
    expected_actions = {1: "unchanged", 3001: "updated", 3003: "inserted"}
    assert rows(merged_df.orderBy("price_key"), "price_key", "action") == [
        (key, expected_actions.get(key, "kept")) for key in (*range(1, 3002), 3003)
    ]


def test_chained_jobs_preserve_schema_and_earlier_changes(store):
    jobs = [
        lambda: facts.reload_facts(
            store, lines(store, *VALID_ROWS), TODAY, cleanup_every=None
        ),
        lambda: facts.upsert_bars(
            store, lines(store, make_price_row(1, "AAA", "2021-05-06", volume="77"))
        ),
        lambda: summaries.append_bars(
            store, lines(store, make_price_row(1, "AAA", "2021-05-06", volume="88"))
        ),
        lambda: store.commit(
            store.write(
                STOCKS.name, store.read(STOCKS).withColumn("sector_key", F.lit(2**40))
            )
        ),
        lambda: facts.rekey_facts(store),
        lambda: maintenance.compact_tables(store),
        lambda: maintenance.cluster_facts(store),
        lambda: facts.upsert_bars(
            store, lines(store, make_price_row(1, "AAA", "2021-05-07"), *VALID_ROWS[:1])
        ),
        lambda: maintenance.remove_duplicates(store),
        lambda: maintenance.apply_retention(store, TODAY),
    ]
    for job in jobs:
        job()
        assert store.read(FACTS).columns == [*FACTS.columns, "line_id", "year"]
    assert collect_sorted_rows(
        store.read(FACTS), "date_key", "volume", "sector_key"
    ) == [
        (20210506, 77, 2**40),
        (20210507, 1000, 2**40),
    ]


def test_rekeying_restores_changed_company_to_reports(spark, tmp_path):
    source_path = write_tables(
        tmp_path,
        dim_sector=[{"sector_key": 1, "sector_name": "Energy"}],
        dim_stock=[
            stock(1, "AAA", is_current=False, effective_to=date(2025, 1, 1)),
            stock(2, "AAA", country_key=None),
        ],
        fact_stock_prices=[fact(1, 1, 20240102), fact(2, 99, 20240102)],
    )
    store = Store.working_copy(spark, source_path)
    wh_before = Warehouse.of(store)
    assert (
        analytics.sector_performance(wh_before).isEmpty()
        and not dashboard.sector_return(wh_before).isEmpty()
    )

    assert rows(
        facts.rekey_facts(store),
        "price_key",
        "old_stock_key",
        "stock_key",
        "country_key",
    ) == [(1, 1, 2, None)]
    assert analytics.sector_performance(Warehouse.of(store)).count() == 1
    assert collect_sorted_rows(
        store.read(FACTS), "price_key", *MEASURES
    ) == collect_sorted_rows(wh_before.facts, "price_key", *MEASURES)
    assert facts.rekey_facts(store).isEmpty()

"""Repeated maintenance runs are incremental and still find every duplicate and expired row."""

from datetime import date
from unittest.mock import patch

import pytest

from closebell import Store
from closebell.plans import facts, maintenance
from closebell.plans.compaction import compact_tables
from closebell.plans.fact_files import get_max_keys
from closebell.plans.reclustering import recluster_facts
from closebell.schemas import FACTS, PRICE_LINES
from closebell.sources.literals import create_literal_df
from tests.support import (
    TODAY,
    collect_sorted_rows,
    fact,
    failing_write,
    make_price_row,
    stock,
    work_done,
    write_tables,
)

YEAR_ROWS = 1000


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with one 2021 fact and one 2024 fact for each of many stocks, in an unpartitioned file."""
    existing_facts = [
        fact(key, 1 + key // 2, (20210601, 20240102)[key % 2])
        for key in range(2 * YEAR_ROWS)
    ]
    return Store(
        spark,
        write_tables(
            tmp_path, dim_stock=[stock(1, "AAA")], fact_stock_prices=existing_facts
        ),
    )


def append(store: Store, *days: str) -> None:
    prices_df = create_literal_df(
        store.spark,
        PRICE_LINES.ddl,
        (make_price_row(row_id, "AAA", day) for row_id, day in enumerate(days)),
    )
    appended = facts.append_facts(
        store, *facts.prepare_incremental_load(store, prices_df)
    )
    store.commit(*appended.tables, marks=appended.marks)


def append_uncompacted_fact(store: Store, price_key: int, date_key: int) -> None:
    row = {"price_key": price_key, "stock_key": 1, "date_key": date_key}
    store.commit(
        store.appended(
            store.write(FACTS.name, create_literal_df(store.spark, FACTS.ddl, [row]))
        )
    )


def test_repeated_deduplication_reads_only_changed_year_partitions(store):
    maintenance.lay_out_facts(store)
    assert maintenance.remove_duplicates(store) == 0
    append(store, "2026-01-02", "2026-01-02")
    with work_done(store.spark) as metrics:
        assert maintenance.remove_duplicates(Store(store.spark, store.root)) == 1
    assert 0 < metrics["read"] < YEAR_ROWS / 10


def test_finds_duplicates_across_unpartitioned_files_and_year_partitions_in_either_order(
    store,
):
    append(store, "2026-01-02")
    assert maintenance.remove_duplicates(store) == 0
    append(store, "2024-01-02")
    assert maintenance.remove_duplicates(store) == 1
    append_uncompacted_fact(store, 9000, 20260102)
    assert maintenance.remove_duplicates(store) == 1
    assert collect_sorted_rows(
        store.read(FACTS).filter("stock_key = 1"), "price_key"
    ) == [(0,), (1,), (2000,)]


def test_next_run_retries_partitions_after_failed_deduplication(store):
    maintenance.lay_out_facts(store)
    append(store, "2024-01-02")
    with failing_write(FACTS.name):
        maintenance.remove_duplicates(store)
    assert maintenance.remove_duplicates(Store(store.spark, store.root)) == 1


@pytest.mark.parametrize("laid_out", [False, True])
def test_retention_applies_to_already_deduplicated_facts(store, laid_out):
    if laid_out:
        maintenance.lay_out_facts(store)
    maintenance.remove_duplicates(store)
    report = maintenance.run_maintenance(
        store, date(2026, 6, 1), True, skip_compaction=True, skip_summaries=True
    )
    assert (report.found.rows_to_delete, report.rows_after) == (YEAR_ROWS, YEAR_ROWS)


def test_maintenance_preserves_cached_max_keys_unless_stale(store):
    append(store, "2024-01-02", "2024-01-03")
    jobs = [
        lambda: recluster_facts(store),
        lambda: maintenance.lay_out_facts(store),
        lambda: maintenance.remove_duplicates(store),
        lambda: compact_tables(store, [FACTS.name]),
        lambda: maintenance.apply_retention(store, TODAY, years=3),
    ]
    for job in jobs:
        table_before = store.table(FACTS)
        job()
        with patch.object(
            Store, "maxima", side_effect=AssertionError("the footers were asked")
        ):
            assert store.table(FACTS) != table_before and get_max_keys(store) == (
                2001,
                YEAR_ROWS,
            )
    append_uncompacted_fact(store, 9000, 20260102)
    maintenance.lay_out_facts(store)
    assert get_max_keys(store) == (9000, YEAR_ROWS)

"""Tests that merged per-folder statistics match a full scan while reading only new folders."""

import pytest
from pyspark.sql import DataFrame

from closebell import Store, Warehouse
from closebell.cli import main
from closebell.plans import facts, maintenance
from closebell.plans.compaction import compact_tables
from closebell.plans.sql_tables import publish_sql_tables
from closebell.plans.statistics import (
    FOLDER_STATISTICS,
    STATISTICS,
    compute_current_statistics,
    refresh_statistics,
)
from closebell.reports.housekeeping import table_statistics
from closebell.schemas import FACTS, PRICE_LINES, STOCKS, TIMESTAMP_TYPE
from closebell.sources.literals import create_literal_df
from closebell.sources.sql_catalog import get_planner_statistics
from tests.support import (
    TODAY,
    fact,
    failing_write,
    make_price_row,
    rows,
    stock,
    work_done,
    write_tables,
)

STORED_ROWS = 3000


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with 1,000 fact rows in each of three years.

    The earliest year is past the retention period. Every tenth row has a null adjusted close.
    """
    date_keys = (20200102, 20240102, 20250102)
    fact_rows = [
        fact(
            key,
            1 + key // 3,
            date_keys[key % 3],
            volume=key,
            price_change="-0.25",
            adj_close_price=key % 10 or None,
        )
        for key in range(STORED_ROWS)
    ]
    store_path = write_tables(
        tmp_path / "it's 100% new",
        dim_stock=[stock(1, "AAA")],
        fact_stock_prices=fact_rows,
    )
    return Store(spark.newSession(), store_path)


def lines(store: Store, *price_rows: dict) -> DataFrame:
    return create_literal_df(store.spark, PRICE_LINES.ddl, price_rows)


def append(store: Store, *price_rows: dict) -> None:
    result = facts.append_facts(
        store, *facts.prepare_incremental_load(store, lines(store, *price_rows))
    )
    store.commit(*result.tables, marks=result.marks)


def assert_stats_match_full_scan(store: Store) -> None:
    merged_stats, full_scan_stats = (
        {row.column_name: row.asDict() for row in stats_df.collect()}
        for stats_df in (
            compute_current_statistics(store, [FACTS]),
            table_statistics(Warehouse.of(store), [FACTS]),
        )
    )
    for column_stats in full_scan_stats.values():
        column_stats["distinct_estimate"] = pytest.approx(
            column_stats["distinct_estimate"], rel=0.03
        )
    assert merged_stats == full_scan_stats


def test_merged_statistics_match_full_scan_after_each_write_operation(store):
    jobs = [
        lambda: append(store, make_price_row(1, "AAA", "2025-01-02", volume="9e9")),
        lambda: maintenance.lay_out_facts(store),
        lambda: facts.upsert_bars(
            store, lines(store, make_price_row(1, "AAA", "2024-01-02", close="0.5"))
        ),
        lambda: maintenance.remove_duplicates(store),
        lambda: compact_tables(store),
        lambda: maintenance.apply_retention(store, TODAY, years=1),
    ]
    for job in jobs:
        job()
        assert_stats_match_full_scan(store)
    assert store.read(FACTS).isEmpty() and store.read(FOLDER_STATISTICS).isEmpty()


def test_published_statistics_reflect_append_and_partition_drop_without_full_scan(
    store,
):
    maintenance.lay_out_facts(store)
    publish_sql_tables(store)
    with work_done(store.spark) as metrics:
        append(store, make_price_row(1, "AAA", "2026-01-02", volume="9e9"))
        publish_sql_tables(store)
        expired_partition = store.partitions(store.table(FACTS))["2020"]
        store.commit(store.split_files(store.table(FACTS), expired_partition.paths)[1])
        publish_sql_tables(store)
    assert 0 < metrics["read"] < STORED_ROWS / 6

    columns = [
        name for name, data_type in FACTS.columns.items() if data_type != TIMESTAMP_TYPE
    ] + ["year"]
    published_stats = get_planner_statistics(
        store.spark.table(FACTS.name).select(columns)
    )
    assert (
        published_stats["volume"].planner_rows,
        published_stats["volume"].max_value,
    ) == (2001, 9_000_000_000)
    store.spark.sql(
        f"analyze table {FACTS.name} compute statistics for columns {', '.join(columns)}"
    )
    for name, analyzed_stats in get_planner_statistics(
        store.spark.table(FACTS.name).select(columns)
    ).items():
        approx_distinct = pytest.approx(analyzed_stats.distinct_estimate, rel=0.15)
        assert vars(published_stats[name]) == vars(analyzed_stats) | {
            "distinct_estimate": approx_distinct
        }


def test_drift_flags_columns_with_wider_range_or_more_nulls(store):
    assert (
        refresh_statistics(store, [FACTS, STOCKS])
        .filter("range_widened or more_nulls")
        .isEmpty()
    )
    append(store, make_price_row(1, "AAA", "2024-01-03", close="1100", adj_close=""))
    drift_df = (
        refresh_statistics(store, [FACTS])
        .filter("range_widened or more_nulls")
        .orderBy("column_name")
    )
    assert rows(
        drift_df,
        "column_name",
        "range_widened",
        "more_nulls",
        "max_value_before",
        "max_value",
    ) == [
        ("adj_close_price", False, True, "9.0000", "9.0000"),
        ("close_price", True, False, "11.0000", "1100.0000"),
        ("price_change", True, False, "-0.2500", "1.0000"),
        ("price_key", True, False, "2999.0000", "3000.0000"),
    ]
    assert store.read(STATISTICS).count() == len(FACTS.columns) + len(STOCKS.columns)


def test_failed_refresh_and_working_copy_do_not_double_count_folders(store):
    with failing_write(STATISTICS.name):
        refresh_statistics(store, [FACTS])
    assert main(["analyse", store.root]) == 0
    assert_stats_match_full_scan(Store(store.spark, store.root))
    assert_stats_match_full_scan(Store.working_copy(store.spark, store.root))

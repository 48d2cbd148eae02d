from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from closebell import Store, Warehouse
from closebell.operators import upkeep
from closebell.plans import maintenance
from closebell.plans.fact_files import write_facts
from closebell.reports import housekeeping
from closebell.schemas import FACTS
from closebell.sources.literals import create_literal_df
from tests.support import (
    collect_sorted_rows,
    fact,
    failing_write,
    rows,
    work_done,
    write_tables,
)


def test_deduplication_keeps_first_loaded_row(spark, tmp_path):
    fact_rows = [
        fact(3, 1, 20240102, volume=3),
        fact(2, 1, 20240102, volume=None),
        fact(9, 2, 20240102),
    ]
    store = Store(spark, write_tables(tmp_path, fact_stock_prices=fact_rows))
    maintenance.remove_duplicates(store)
    assert collect_sorted_rows(store.read(FACTS), "price_key", "volume") == [
        (2, None),
        (9, 1000),
    ]


def test_duplicate_groups_handles_any_date_key_and_shuffles_one_row_per_stock_month(
    spark,
):
    date_keys = [
        0,
        -1,
        -(2**31),
        2**31 - 1,
        20250231,
        20250232,
        20250264,
        20250299,
        20250300,
        None,
    ]
    duplicate_rows = [
        {"stock_key": 1, "date_key": key}
        for copies, key in enumerate(date_keys)
        for _ in range(copies)
    ]
    edge_case_df = create_literal_df(spark, FACTS.ddl, duplicate_rows)
    assert collect_sorted_rows(
        upkeep.duplicate_groups(edge_case_df)
    ) == collect_sorted_rows(
        edge_case_df.groupBy("stock_key", "date_key").count().filter("count > 1")
    )

    unique_df = spark.range(0, 100 * 12 * 28, 1, 4).selectExpr(
        "id div 336 as stock_key",
        "int(20240101 + id div 28 % 12 * 100 + id % 28) as date_key",
    )
    with work_done(spark) as metrics:
        assert upkeep.duplicate_groups(unique_df).collect() == []
    assert metrics["shuffled"] == 100 * 12


def test_compaction_stays_near_target_size_with_mixed_file_sizes(spark, tmp_path):
    store = Store(spark, str(tmp_path / "with a space"))

    def write_files(num_files: int, rows_per_file: int):
        return store.write(
            "numbers",
            spark.range(0, num_files * rows_per_file, 1, num_files).selectExpr(
                "xxhash64(id) as value"
            ),
        )

    oversized = write_files(1, 40_000)
    store.commit(write_files(60, 1).plus(write_files(12, 10_000)).plus(oversized))
    assert maintenance.compact_tables(store, target_bytes=250_000) > 60
    file_sizes = sorted(
        size for _, size in store.files(store.table("numbers")).collect()
    )
    assert (
        len(file_sizes) <= 7
        and file_sizes[-2] <= 250_000
        and oversized.paths[0] in store.table("numbers").paths
    )
    assert store.read("numbers").count() == 160_060


def test_compaction_merges_all_files_in_bounded_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(store.write("numbers", spark.range(0, 21, 1, 21)))
    with patch.object(
        Store, "read_grouped", autospec=True, side_effect=Store.read_grouped
    ) as read_spy:
        maintenance.compact_tables(store, batch_files=10)
    assert [sum(map(len, call.args[2])) for call in read_spy.call_args_list] == [
        10,
        10,
        3,
    ]
    assert len(store.read("numbers").inputFiles()) == 1 and collect_sorted_rows(
        store.read("numbers")
    ) == collect_sorted_rows(spark.range(21))


def test_empty_run_log_summary_reports_no_runs(spark, tmp_path):
    assert rows(
        housekeeping.run_log_summary(Warehouse.open(spark, write_tables(tmp_path)))
    ) == [(0, 0, "Never", 0)]

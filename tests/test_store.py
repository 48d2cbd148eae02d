from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell import Store, Warehouse
from closebell.schemas import FACTS
from closebell.sources import scratch
from tests.support import (
    collect_sorted_rows,
    fact,
    rows,
    settings,
    work_done,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store, 100% new + odd"))


def test_writes_are_visible_only_after_commit(spark, store):
    store.commit(
        store.write("left", spark.range(1)), store.write("right", spark.range(1))
    )
    uncommitted_tables = [
        store.write("left", spark.range(2)),
        store.write("right", spark.range(3)),
    ]
    assert [
        Store(spark, store.root).read(name).count() for name in ("left", "right")
    ] == [1, 1]
    store.commit(*uncommitted_tables, marks={"step": 7})
    reopened_store = Store(spark, store.root)
    assert [reopened_store.read(name).count() for name in ("left", "right")] == [2, 3]
    assert reopened_store.mark("step") == 7


def test_reader_snapshot_is_isolated_from_later_commits(spark, store):
    store.commit(store.write("numbers", spark.range(1)))
    snapshot = Warehouse.of(store)
    store.commit(store.write("numbers", spark.range(5)))
    assert snapshot.table("numbers").count() == 1


def test_failed_write_leaves_table_readable(spark, store):
    store.commit(store.write("numbers", spark.range(3)))
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            store.write(
                "numbers",
                spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id)"),
            )
        )
    assert Store(spark, store.root).read("numbers").count() == 3


def test_rejects_commit_from_stale_writer(spark, store):
    stale_writer = Store(spark, store.root)
    store.commit(store.write("numbers", spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(stale_writer.write("numbers", spark.range(2)))
    assert Store(spark, store.root).read("numbers").count() == 1


def test_working_copy_does_not_modify_base_store(spark, tmp_path):
    base_path = write_tables(
        tmp_path / "base",
        fact_stock_prices=[fact(1, 1, 20240102), fact(2, 1, 20240103)],
    )
    original_contents = {path: path.read_bytes() for path in Path(base_path).iterdir()}
    working_copy = Store.working_copy(spark, base_path)
    working_copy.commit(
        working_copy.write(FACTS.name, working_copy.read(FACTS).filter("price_key = 2"))
    )
    assert rows(Warehouse.open(spark, working_copy.root).facts, "price_key") == [(2,)]
    assert {
        path: path.read_bytes() for path in Path(base_path).iterdir()
    } == original_contents


def test_split_selects_files_containing_affected_rows(spark, store):
    partitioned = store.write(
        "numbers",
        spark.range(0, 40, 1, 2).withColumn("year", F.col("id") % 2),
        ["year"],
    )
    unpartitioned = store.write("numbers", spark.range(40, 60, 1, 2))
    affected, unaffected = store.split(
        partitioned.plus(unpartitioned), lambda df: df.filter("id = 3")
    )
    assert collect_sorted_rows(store.read(affected), "id") == collect_sorted_rows(
        spark.range(1, 20, 2)
    )
    assert collect_sorted_rows(
        store.read(unaffected.plus(affected)), "id"
    ) == collect_sorted_rows(spark.range(60))
    assert unpartitioned.paths[0] in unaffected.paths


def test_split_selects_most_affected_folders_in_full_when_max_files_is_exceeded(
    spark, store
):
    few_matches, many_matches, no_matches = (
        store.write("numbers", spark.range(start, start + 6, 1, 6))
        for start in (0, 10, 20)
    )
    _, table = store.split(
        few_matches.plus(many_matches, no_matches), lambda df: df.filter("id = 15")
    )
    affected, unaffected = store.split(
        table, lambda df: df.filter("id in (0, 10, 11, 12)"), max_files=2
    )
    assert sorted(rows(store.read(affected))) == [
        (0,),
        (10,),
        (11,),
        (12,),
        (13,),
        (14,),
    ]
    assert collect_sorted_rows(
        store.read(unaffected.plus(affected))
    ) == collect_sorted_rows(store.read(table))
    assert (
        many_matches.paths[0]
        in store.split(
            few_matches.plus(many_matches), lambda df: df.filter("id > 4"), 2
        )[0].paths
    )


def test_maxima_uses_parquet_footers_unless_statistics_are_missing(
    spark, store, tmp_path
):
    table = store.write(
        "numbers",
        spark.range(0, 5000, 1, 2).withColumn("year", F.col("id") % 2),
        ["year"],
    )
    table = table.plus(store.write("numbers", spark.range(-9, 0, 1, 1)))
    with work_done(spark) as metrics:
        assert store.maxima(table, ["id"]) == [4999]
    assert metrics["read"] < 20
    pq.write_table(
        pa.table({"id": [7000]}), tmp_path / "bare.parquet", write_statistics=False
    )
    assert store.maxima(
        replace(table, paths=(*table.paths, str(tmp_path / "bare.parquet"))), ["id"]
    ) == [7000]


def test_superseded_folders_are_listed_not_deleted(spark, store):
    old_table = store.write("numbers", spark.range(3))
    new_table = store.write("numbers", spark.range(0, 4, 1, 2))
    store.commit(old_table)
    store.commit(store.split(new_table, lambda df: df.filter("id = 0"))[1])
    assert store.superseded_folders() == list(old_table.paths)
    assert store.read(old_table).count() == 3


def test_reading_missing_table_raises_unless_schema_is_given(store):
    with pytest.raises(FileNotFoundError, match=FACTS.name):
        store.read(FACTS.name)
    assert store.read(FACTS).columns == list(FACTS.columns)


def test_tables_can_be_queried_in_sql(spark, sample):
    wh = Warehouse.open(spark, sample)
    wh.create_views()
    assert (
        spark.sql("select count(*) from fact_stock_prices").first()[0]
        == wh.facts.count()
    )


def test_scratch_folders_are_under_session_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: tmp_path}):
            assert scratch.new_folder(spark, "store").startswith(f"{tmp_path}/")


def test_cluster_session_never_falls_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(cluster_session)

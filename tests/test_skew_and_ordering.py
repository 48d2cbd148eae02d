"""Skew-resistant operators match plain joins and window functions while spreading hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators import ordering, skew
from closebell.operators.keys import assign_surrogate_keys, get_max_key
from closebell.sources.scratch import write_scratch_table
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, rows, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which half of the rows have key 0 and a fifth of the values are null."""
    return spark.range(4000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 97) as key",
        "if(id % 5 = 0, null, cast(id * 37 % 1000 as decimal(12,4))) as value",
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("where", [None, "id % 3 = part"])
def test_lookup_join_matches_plain_join(spark, skewed, how, where):
    left_df = skewed.withColumn("key", F.expr("if(id % 4 = 1, null, key)"))
    lookup_df = spark.range(100).selectExpr("id div 2 as key", "id % 2 as part")
    expected_df = left_df.join(
        lookup_df.toDF("other", "part"),
        F.expr(f"key = other and {where or 'true'}"),
        how,
    ).drop("other")
    actual_df = skew.join_lookup(
        left_df, lookup_df, ["key"], how, row_id="id", where=where
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "types", [("bigint", "int"), ("int", "bigint"), ("int", "decimal(20,0)")]
)
def test_lookup_join_matches_keys_of_different_types(spark, skewed, how, types):
    left_df = skewed.withColumn("key", F.col("key").cast(types[0]))
    lookup_df = spark.range(50).selectExpr(
        f"cast(id as {types[1]}) as key", "-id as label"
    )
    assert collect_sorted_rows(
        skew.join_lookup(left_df, lookup_df, ["key"], how, row_id="id")
    ) == collect_sorted_rows(left_df.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(97).selectExpr("id as key", "-id as label")
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        assert max_partition_rows(skewed.join(lookup_df, "key")) >= 2000
        assert (
            max_partition_rows(
                skew.join_lookup(skewed, lookup_df, ["key"], row_id="id")
            )
            < 800
        )


def test_can_broadcast_respects_broadcast_threshold(spark):
    text_df = spark.range(10_000).selectExpr("id", "repeat('x', 100) as text")
    assert not skew.can_broadcast(text_df.filter("id < 5"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        assert skew.can_broadcast(text_df.filter("id < 5"))
        assert not skew.can_broadcast(text_df.filter("id < 500"))
        assert not skew.can_broadcast(
            text_df.filter("id < 5").selectExpr("array_repeat(text, 9999)")
        )


def test_first_and_last_per_key_preserve_nulls_in_selected_row(spark):
    df = spark.sql(
        "values (1, 2, 'b'), (1, 1, null), (null, 3, 'c'), (null, 4, null) as t(key, id, value)"
    )
    assert collect_sorted_rows(skew.get_first_per_key(df, ["key"], "id")) == [
        (1, 1, None),
        (None, 3, "c"),
    ]
    assert collect_sorted_rows(skew.get_last_per_key(df, ["key"], "id")) == [
        (1, 2, "b"),
        (None, 4, None),
    ]


@pytest.mark.parametrize("broadcast_runs", [0, ordering.BROADCAST_RUNS])
def test_global_row_number_matches_window_function(skewed, monkeypatch, broadcast_runs):
    monkeypatch.setattr(ordering, "BROADCAST_RUNS", broadcast_runs)
    order_by = [F.desc("key"), F.col("id")]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert collect_sorted_rows(
        ordering.with_global_row_number(skewed, order_by), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_window_function(skewed, keys):
    skewed = skewed.withColumn("key", F.expr("if(id % 4 = 1, null, key)"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "total": F.sum("value").over(preceding_window),
            "peak": F.max("value").over(preceding_window),
        }
    )
    actual_df = ordering.with_preceding_aggregates(
        skewed, keys, ["id"], {"total": ("sum", "value"), "peak": ("max", "value")}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("block_rows", [1, 13, 8192])
def test_moving_averages_match_window_function_for_any_block_size(skewed, block_rows):
    window_sizes = {"own": 1, "short": 3, "long": 10}
    window = Window.partitionBy("key").orderBy("id")
    averages = {
        name: F.avg("value").over(window.rowsBetween(1 - size, 0))
        for name, size in window_sizes.items()
    }
    expected_df = skewed.withColumns(averages)
    actual_df = ordering.with_moving_averages(
        skewed, ["key"], ["id"], "value", window_sizes, block_rows
    )
    columns = ["id", *(F.col(name).cast("decimal(18,6)") for name in window_sizes)]
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_moving_averages_spread_long_series_across_partitions(skewed):
    assert (
        max_partition_rows(
            ordering.with_moving_averages(
                skewed, ["key"], ["id"], "value", {"mean": 5}, 40
            )
        )
        < 1400
    )


def test_surrogate_keys_are_unique_deterministic_and_above_existing_max(spark, skewed):
    def assign_and_collect_keys(df: DataFrame) -> list[tuple]:
        max_key = get_max_key(spark.range(2**40, 2**40 + 3), "id")
        return rows(
            assign_surrogate_keys(df, "new", max_key, ["key"], ["id"]).orderBy(
                "key", "id"
            ),
            "key",
            "new",
        )

    key_pairs = assign_and_collect_keys(skewed)
    assert (
        len({surrogate_key for _, surrogate_key in key_pairs}) == 4000
        and min(surrogate_key for _, surrogate_key in key_pairs) > 2**40 + 2
    )
    assert (
        key_pairs == sorted(key_pairs) == assign_and_collect_keys(skewed.repartition(3))
    )


def test_can_broadcast_measures_uncompressed_size_of_arrays(spark):
    arrays_df = write_scratch_table(
        spark.range(0, 300, 1, 1).selectExpr("id", "array_repeat(7L, 5000) as hashes"),
        "arrays",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1 << 20}):
        assert skew.estimate_size_bytes(arrays_df) < 1 << 20
        assert skew.can_broadcast(
            arrays_df.filter("id < 9")
        ) and not skew.can_broadcast(arrays_df)

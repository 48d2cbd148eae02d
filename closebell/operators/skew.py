"""Skew-resistant joins and per-key deduplication, for data where one stock accounts for a large share of rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from closebell.sources.scratch import materialize

# Code tables whose files are no larger than this are always broadcast.
CODE_TABLE_BYTES = 8 << 20
# Minimum input size that justifies a separate task.
REPARTITION_BYTES = 256 << 10
# Salt buckets are hashed to shuffle partitions, so several small ones per partition balance better than a few large ones.
SALT_BUCKETS_PER_PARTITION = 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and doesn't trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_single_partition(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit within the advisory shuffle partition size, in which case skew doesn't matter."""
    return estimate_size_bytes(rows) <= _get_conf_bytes(
        rows, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Estimates are far too high after joins and selective filters, so flat rows whose estimate fails are measured. So
    are arrays whose estimate passes, since Parquet can store them in a tiny part of their size.
    """
    threshold = _get_conf_bytes(rows, "spark.sql.autoBroadcastJoinThreshold")
    if threshold < 0:
        return False
    array_sizes = [
        8 * F.array_size(name).cast("long")
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    if estimate_size_bytes(rows) <= threshold:
        if not array_sizes:
            return True
    elif not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        return False
    string_sizes = [
        F.octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (F.coalesce(size, F.lit(0)) for size in (*string_sizes, *array_sizes)),
        F.lit(8 * len(rows.columns)),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def repartition_if_small(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work; Spark would read it in one or two tasks.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // REPARTITION_BYTES)
    num_scan_tasks = 1 + size_bytes // max(
        1, _get_conf_bytes(rows, "spark.sql.files.openCostInBytes")
    )
    return (
        rows.repartition(num_partitions, row_id)
        if num_partitions > 2 * num_scan_tasks
        else rows
    )


def join_codes(
    rows: DataFrame, codes: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join to a code table, such as sectors, that doesn't grow with the data.

    A shuffle on such a low-cardinality key would be heavily skewed, so a table within ``CODE_TABLE_BYTES`` is
    broadcast even if automatic broadcasts are disabled. For a larger table, Spark chooses the join strategy.
    """
    return rows.join(
        F.broadcast(codes) if estimate_size_bytes(codes) <= CODE_TABLE_BYTES else codes,
        on,
        how,
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    where: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, without sending a hot key to a single task.

    The lookup is broadcast if it is small enough. Otherwise each hot key is salted by a hash of the SQL columns
    ``row_id``, with a bucket count proportional to its share of rows, and only the lookup rows for hot keys are
    replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``where`` is an additional SQL join
    condition over both sides. Apart from ``on``, the sides must not share column names.
    """
    if can_broadcast(lookup_df):
        return _join(rows, F.broadcast(lookup_df), on, how, where)

    # Equal values of different types hash differently, so cast both sides' join keys to their common type first.
    key_schema = rows.select(*on).union(lookup_df.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    bucket_counts_df = F.broadcast(
        _get_hot_key_salt_buckets(rows.select(key_hash.alias("_key_hash")))
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key_hash", key_hash)
            .join(bucket_counts_df, "_key_hash", "left")
            .fillna({"_lanes": 1})
        )

    salted_df = with_bucket_count(rows).select(
        *rows.columns, F.expr(f"pmod(xxhash64({row_id}), _lanes) as _lane")
    )
    replicated_df = with_bucket_count(lookup_df).select(
        *lookup_df.columns, F.expr("explode(sequence(0L, _lanes - 1))").alias("_lane")
    )
    return _join(salted_df, replicated_df, [*on, "_lane"], how, where).drop("_lane")


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. ``order_col`` must uniquely identify a row.

    Uses an aggregate so that groups are reduced before the shuffle, whereas a window would shuffle every row.
    """
    return _select_row_per_key(rows, keys, order_col, "min")


def get_last_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key; see :func:`get_first_per_key`."""
    return _select_row_per_key(rows, keys, order_col, "max")


def _get_conf_bytes(rows: DataFrame, conf_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", rows.sparkSession.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_col: str, agg_func: str
) -> DataFrame:
    # Use one aggregate per column rather than a single struct: fixed-width columns then stay in a hash aggregate, and
    # unused columns are pruned at the scan.
    agg_exprs = [
        F.expr(
            f"{agg_func}({order_col}) as {order_col}"
            if name == order_col
            else f"{agg_func}_by(`{name}`, {order_col}) as `{name}`"
        )
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def _get_hot_key_salt_buckets(key_hashes_df: DataFrame) -> DataFrame:
    """Return the salt bucket count for each key that needs more than one. There are always fewer such keys than buckets."""
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        key_hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = key_hashes_df.groupBy("_key_hash").count()
    row_fraction = F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
    return materialize(
        key_counts_df.select(
            "_key_hash", F.ceil(row_fraction * total_buckets).alias("_lanes")
        ).filter("_lanes > 1")
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    where: str | None,
) -> DataFrame:
    if where is None:
        return left_df.join(right_df, list(on), how)
    aliases = {key: f"_right_{key}" for key in on}
    condition = " and ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({where})"]
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())

"""Row numbering, running totals and moving averages over sequences too large for one task.

A window function processes each window partition in a single task. These operators range-partition the rows into
balanced slices instead, and carry over only the state that the next slice needs. The slices are checkpointed,
because range boundaries are sampled and would otherwise differ each time the rows are read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.skew import fits_single_partition
from closebell.sources.scratch import materialize

BLOCK_ROWS = 2048
# Maximum number of runs to broadcast. With a file path per run, this amounts to tens of megabytes.
BROADCAST_RUNS = 200_000

_SLICE = "_slice"
_COMBINE = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


def with_sequential_id(
    rows: DataFrame, run_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a sequential ID starting at 1 that follows the existing row order.

    ``run_cols`` identify and order contiguous runs of rows within partitions, such as file splits. There is about one
    run per task or input file, and only the run sizes are gathered in a single partition. The resulting offsets are
    broadcast if there are few enough; otherwise the join shuffles the rows. ``run_cols`` are dropped from the result.
    """
    materialized_df = materialize(
        rows.withColumn(name, F.monotonically_increasing_id())
    )
    run_sizes_df = materialized_df.groupBy(*run_cols).agg(
        F.min(name).alias("_first"), F.count("*").alias("_size")
    )
    preceding_row_count = F.sum("_size").over(Window.orderBy(*run_cols)) - F.col(
        "_size"
    )
    offsets_df = run_sizes_df.select(
        *run_cols, (preceding_row_count + F.expr("1 - _first")).alias("_shift")
    )
    if (
        materialized_df._jdf.rdd().getNumPartitions() + len(rows._jdf.inputFiles())
        <= BROADCAST_RUNS
    ):
        offsets_df = F.broadcast(offsets_df)
    numbered_df = materialized_df.join(offsets_df, list(run_cols)).withColumn(
        name, F.expr(f"{name} + _shift")
    )
    return numbered_df.drop("_shift", *run_cols)


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a global row number starting at 1, sorted by ``order``, which must have no ties."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return with_sequential_id(
        sorted_df.withColumn(_SLICE, F.spark_partition_id()), [_SLICE], name
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same ``keys`` (null-safe). The first row gets null.

    ``aggregates`` maps each output column name to ``"sum"`` or ``"max"`` and the SQL expression to aggregate. If
    ``keys`` is empty, all rows form one group.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    agg_exprs = {
        name: F.expr(f"{function}({value_sql})")
        for name, (function, value_sql) in aggregates.items()
    }
    if keys and fits_single_partition(rows):
        return rows.withColumns(
            {
                name: agg_expr.over(preceding_window(keys, order))
                for name, agg_expr in agg_exprs.items()
            }
        )

    slice_keys = [*keys, _SLICE]
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    slice_totals_df = sliced_df.groupBy(*slice_keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
    )
    carryover_df = slice_totals_df.select(
        *(F.col(key).alias(f"_of_{key}") for key in slice_keys),
        *(
            F.expr(f"{function}({name})")
            .over(preceding_window(keys, [_SLICE]))
            .alias(f"_carried_{name}")
            for name, (function, _) in aggregates.items()
        ),
    )
    return (
        sliced_df.withColumns(
            {
                name: agg_expr.over(preceding_window(slice_keys, order))
                for name, agg_expr in agg_exprs.items()
            }
        )
        .join(
            carryover_df,
            F.expr(" and ".join(f"{key} <=> _of_{key}" for key in slice_keys)),
        )
        .selectExpr(
            *rows.columns,
            *(
                f"{_COMBINE[function].format(name, f'_carried_{name}')} as {name}"
                for name, (function, _) in aggregates.items()
            ),
        )
    )


def with_moving_averages(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    window_sizes: Mapping[str, int],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add trailing moving averages of the decimal ``value_col`` per key, including the current row and ignoring nulls.

    ``window_sizes`` maps each output column name to a number of rows. The sorted rows are split into equal blocks, each
    overlapping the end of the previous one, so a key of any size is distributed across the cluster. Window sums are
    differences of running sums, so the cost per row is independent of the window size.
    """
    overlap = max(window_sizes.values()) - 1
    block_size = max(block_rows, overlap)
    primary_block_sql = f"_position div {block_size}"
    blocks_df = with_global_row_number(rows, [*keys, *order], "_position").withColumn(
        "_block",
        F.expr(
            f"explode(sequence({primary_block_sql}, (_position + {overlap}) div {block_size}))"
        ),
    )
    window_spec = f"partition by _block, {', '.join(keys)} order by _position"
    running_totals_df = blocks_df.selectExpr(
        "*",
        f"coalesce(sum({value_col}) over ({window_spec} rows unbounded preceding), 0) as _sum",
        f"count({value_col}) over ({window_spec} rows unbounded preceding) as _count",
    )
    average_exprs = [
        f"try_divide(_sum - lag(_sum, {window_size}, 0) over ({window_spec}),"
        f" _count - lag(_count, {window_size}, 0) over ({window_spec})) as {name}"
        for name, window_size in window_sizes.items()
    ]
    return (
        running_totals_df.selectExpr("*", *average_exprs)
        .filter(f"_block = {primary_block_sql}")
        .select(*rows.columns, *window_sizes)
    )

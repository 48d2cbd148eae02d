"""Compact small files, using a plan that Spark computes from the file listing.

The plan splits each partition's small files into batches, then packs each batch into bins, one per output file.
Only the paths of the current batches are collected to the driver, and each step is committed before the next starts.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import schemas
from closebell.operators.ordering import with_preceding_aggregates
from closebell.plans.concurrency import run_concurrently
from closebell.plans.fact_files import commit_rewritten, write_facts
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.reports.summaries import SUMMARIES
from closebell.schemas import FACTS
from closebell.sources.scratch import materialize
from closebell.sources.store import Store, Table, extract_partition_value
from closebell.sources.warehouse import Warehouse

# At this size, file open overhead is already low. A larger target would rewrite much more data in fewer tasks.
COMPACTED_FILE_BYTES = 32 << 20
# Maximum number of files rewritten per partition at a time.
MAX_FILES_PER_BATCH = 10_000


@followed_by_sql_tables
def compact_tables(
    store: Store,
    names: Iterable[str] | None = None,
    target_bytes: int = COMPACTED_FILE_BYTES,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> int:
    """Compact small files within each partition without changing any rows, and return the number of files merged.

    If ``names`` is omitted, all tables are compacted except the inputs, which are owned by their producers, and the
    summaries, which are rewritten on every refresh. If a partition needs several batches, their output is compacted
    in further passes.
    """
    excluded_tables = {*SUMMARIES, *(schema.name for schema in schemas.INPUTS)}
    names = sorted(
        Warehouse.of(store).names - excluded_tables if names is None else names
    )
    files_per_pass = []
    while names:
        plan_df = materialize(plan_compaction(store, names, target_bytes, batch_files))
        batches = (
            plan_df.groupBy("batch", "table_name", "part")
            .agg(F.sum(F.size("paths")).alias("files"))
            .collect()
        )
        for batch_number, batch_rows in groupby(
            sorted(batches, key=lambda row: row.batch), lambda row: row.batch
        ):
            _compact_batch(
                store,
                plan_df.filter(F.col("batch") == batch_number),
                [(row.table_name, row.part) for row in batch_rows],
            )
        files_per_pass.append(sum(row.files for row in batches))
        is_single_batch = all(
            row.batch == 0 and row.files < batch_files for row in batches
        )
        if (
            is_single_batch
            or len(files_per_pass) > 1
            and files_per_pass[-1] >= files_per_pass[-2]
        ):
            break
    return sum(files_per_pass)


def plan_compaction(
    store: Store,
    names: Iterable[str],
    target_bytes: int,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Return one row per multi-file bin, with ``table_name``, ``part``, ``batch`` and ``paths``.

    Each batch's files are packed sequentially into bins of ``target_bytes``, smallest first. No data file is opened.
    """
    listing_dfs = (
        store.files(store.table(name)).withColumn("table_name", F.lit(name))
        for name in names
    )
    files_df = reduce(DataFrame.union, listing_dfs).withColumn(
        "part", extract_partition_value("path")
    )
    # Skip partitioned tables other than the fact table, since their jobs overwrite them in full.
    small_files_df = files_df.filter(
        f"length < {int(target_bytes)} and (part is null or table_name = '{FACTS.name}')"
    )
    ranked_df = with_preceding_aggregates(
        small_files_df,
        ["table_name", "part"],
        ["length", "path"],
        {"smaller": ("sum", "1L")},
    )
    grouped_by_batch = ranked_df.groupBy(
        "table_name",
        "part",
        F.expr(f"coalesce(smaller, 0) div {int(batch_files)} as batch"),
    )
    bounds_expr = f"""aggregate(
        files.length,
        named_struct('starts', cast(array() as array<int>), 'room', -1L, 'place', 1),
        (bins, bytes) -> named_struct(
            'starts', if(bytes > bins.room, array_append(bins.starts, bins.place), bins.starts),
            'room', if(bytes > bins.room, {int(target_bytes)}, bins.room) - bytes,
            'place', bins.place + 1),
        bins -> array_append(bins.starts, bins.place))"""
    bins_expr = "transform(sequence(1, size(bounds) - 1), n -> slice(files, bounds[n - 1], bounds[n] - bounds[n - 1]).path)"
    return (
        grouped_by_batch.agg(
            F.sort_array(F.collect_list(F.struct("length", "path"))).alias("files")
        )
        .selectExpr("*", f"{bounds_expr} as bounds")
        .selectExpr("table_name", "part", "batch", f"explode({bins_expr}) as paths")
        .filter("size(paths) > 1")
    )


def _compact_batch(
    store: Store, plan_df: DataFrame, planned_partitions: list[tuple[str, str | None]]
) -> None:
    """Compact one batch for each of the ``planned_partitions`` and commit the affected tables."""
    partitions_by_table = {
        name: store.partitions(store.table(name)) for name in dict(planned_partitions)
    }

    def compact_partition(name: str, partition_value: str | None) -> None:
        partition_plan_df = plan_df.filter(
            (F.col("table_name") == name) & F.col("part").eqNullSafe(partition_value)
        )
        bins = [row.paths for row in partition_plan_df.collect()]
        partitions_by_table[name][partition_value] = _write_compacted_files(
            store,
            partitions_by_table[name][partition_value],
            bins,
            is_year=partition_value is not None,
        )

    run_concurrently(
        store.spark,
        *(partial(compact_partition, *partition) for partition in planned_partitions),
    )
    commit_rewritten(
        store,
        *(
            replace(store.table(name), paths=()).plus(*partitions.values())
            for name, partitions in partitions_by_table.items()
        ),
    )


def _write_compacted_files(
    store: Store, table: Table, bins: list[list[str]], is_year: bool
) -> Table:
    """Rewrite the binned files. Those in a fact year partition are reclustered together to preserve data skipping."""
    binned_files, remaining_files = store.split_files(table, chain(*bins))
    if is_year:
        return remaining_files.plus(
            write_facts(store, store.read(binned_files), len(bins))
        )
    return remaining_files.plus(
        store.write(table.name, store.read_grouped(table, bins))
    )

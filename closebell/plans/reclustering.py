"""Recluster only the year partitions of the fact table that appends have fragmented.

Each write sorts its own rows along the clustering curve, but a small write has too few row groups to separate them by
many keys, and each lookup must open every write. The more of a partition lies outside its largest write, the less
effective data skipping is. That fraction comes from the file listing, so choosing partitions to rewrite opens no files.
"""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.plans.fact_files import commit_rewritten, write_facts
from closebell.plans.maintenance import CLUSTERED_FILE_BYTES
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.schemas import FACTS
from closebell.sources.store import Store, extract_partition_value

log = logging.getLogger(__name__)

# Rewrite a partition once more than this fraction of its bytes is unclustered. This caps write amplification at 5x.
MAX_STRAY_SHARE = 0.2


def compute_layout_drift(store: Store) -> DataFrame:
    """Return ``writes``, ``files``, ``size_bytes`` and ``stray_share`` for each ``year`` partition of the facts.

    ``stray_share`` is the fraction of bytes outside the partition's largest write. Unpartitioned files have a null
    year and a ``stray_share`` of 1.
    """
    files_df = store.files(store.table(FACTS))
    write_dir = F.regexp_replace("path", "/[^/]*$", "").alias("write")
    writes_df = files_df.groupBy(
        extract_partition_value("path").cast("int").alias("year"), write_dir
    ).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    return writes_df.groupBy("year").agg(
        F.count("*").alias("writes"),
        F.sum("files").alias("files"),
        F.sum("bytes").alias("size_bytes"),
        F.expr(
            "if(year is null, 1, 1 - try_divide(max(bytes), sum(bytes))) as stray_share"
        ),
    )


@followed_by_sql_tables
def recluster_facts(
    store: Store,
    max_stray_share: float = MAX_STRAY_SHARE,
    target_bytes: int = CLUSTERED_FILE_BYTES,
) -> list[int]:
    """Recluster each year partition whose drift exceeds ``max_stray_share``, worst first, and return those years.

    Row contents are unchanged. Unpartitioned facts are first partitioned by year. After that, each shuffle covers at
    most one year, and each year is committed separately, so an interrupted run keeps its progress. Re-keying changes
    keys within files, which a file listing can't detect; after extensive re-keying, cluster the whole table instead.
    """
    if None in store.partitions(store.table(FACTS)):
        for unpartitioned in (
            compute_layout_drift(store).filter("year is null").collect()
        ):
            _recluster_partition(
                store, None, math.ceil(unpartitioned.size_bytes / target_bytes)
            )
    drifted_df = compute_layout_drift(store).filter(
        F.col("year").isNotNull() & (F.col("stray_share") > max_stray_share)
    )
    drifted_rows = sorted(
        drifted_df.collect(), key=lambda row: (-row.stray_share, row.year)
    )
    for row in drifted_rows:
        _recluster_partition(
            store, str(row.year), math.ceil(row.size_bytes / target_bytes)
        )
        log.info(
            "laid out %d again: %d writes, %.0f%% stray",
            row.year,
            row.writes,
            100 * row.stray_share,
        )
    return [row.year for row in drifted_rows]


def _recluster_partition(store: Store, partition: str | None, slices: int) -> None:
    table = store.table(FACTS)
    partitions = store.partitions(table)
    rewritten = write_facts(store, store.read(partitions.pop(partition)), slices)
    empty_table = replace(
        table, paths=(), group_rows=table.group_rows or rewritten.group_rows
    )
    commit_rewritten(store, empty_table.plus(*partitions.values(), rewritten))

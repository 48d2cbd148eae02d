"""Table maintenance: retention, deduplication, clustering, statistics, and the job that orchestrates them."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators import upkeep
from closebell.operators.layout import UNDATED_PARTITION
from closebell.operators.ordering import with_global_row_number
from closebell.operators.skew import estimate_size_bytes
from closebell.plans.compaction import MAX_FILES_PER_BATCH, compact_tables
from closebell.plans.concurrency import run_concurrently
from closebell.plans.fact_files import commit_rewritten, rewrite_facts, write_facts
from closebell.plans.live_tables import compact_deltas
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.plans.statistics import refresh_statistics
from closebell.plans.summaries import refresh_summaries
from closebell.reports import housekeeping
from closebell.schemas import FACTS
from closebell.sources.scratch import materialize, write_scratch_table
from closebell.sources.store import Store, Table
from closebell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLUSTERED_FILE_BYTES = 128 << 20
SKIPPED = "skipped"

_DEDUPLICATED_MARKER = "partitions_without_duplicates"


@dataclass(frozen=True)
class InspectionResult:
    """Warehouse state before maintenance. ``surplus_rows`` counts the duplicates that would remain after retention."""

    storage: list[Row]
    superseded_files: int
    superseded_bytes: int
    dated_rows: int
    oldest_date: date | None
    newest_date: date | None
    distinct_days: int
    duplicate_groups: int
    rows_to_delete: int
    surplus_rows: int


@dataclass(frozen=True)
class MaintenanceReport:
    """The inspection result, final fact row count and per-step outcomes of a maintenance run."""

    found: InspectionResult
    rows_after: int
    steps: dict[str, str]


@followed_by_sql_tables
def run_maintenance(
    store: Store,
    as_of: date,
    clean: bool = False,
    retain_years: int = upkeep.RETENTION_YEARS,
    skip_compaction: bool = False,
    skip_summaries: bool = False,
) -> MaintenanceReport:
    """Inspect the warehouse, delete expired and duplicate facts if ``clean``, then compact and refresh.

    Each step is idempotent and commits independently, so a rerun completes an interrupted run. Only year partitions
    changed since the last cleanup are checked for duplicates, and statistics are computed only for new directories.
    """
    inspection, duplicate_groups_df = _inspect_warehouse(store, as_of, retain_years)
    if clean:
        _delete_facts(
            store, duplicate_groups_df, upkeep.get_retention_cutoff(as_of, retain_years)
        )
    deletion_summary = f"{inspection.rows_to_delete} expired and {inspection.surplus_rows} duplicate facts"
    steps = {
        "storage": f"{inspection.storage[0].total_size_mb} MB, {inspection.storage[0].status}; "
        f"another {inspection.superseded_bytes} bytes are in {inspection.superseded_files} superseded files",
        "duplicates": f"{inspection.duplicate_groups} stock-days are stored more than once",
        "cleaning": (
            f"deleted {deletion_summary}"
            if clean
            else f"dry run: would delete {deletion_summary}"
        ),
        "compaction": SKIPPED if skip_compaction else _run_compaction_step(store),
    }
    if clean:
        _mark_partitions_cleaned(store)
    rows_after, steps["statistics"], steps["summaries"] = run_concurrently(
        store.spark,
        store.read(FACTS.name).count,
        lambda: SKIPPED if skip_compaction else _run_statistics_step(store),
        lambda: SKIPPED if skip_summaries else _run_summaries_step(store),
    )
    for step, outcome in steps.items():
        log.info("maintenance %s: %s", step, outcome)
    return MaintenanceReport(inspection, rows_after, steps)


@followed_by_sql_tables
def apply_retention(
    store: Store, as_of: date, years: int = upkeep.RETENTION_YEARS
) -> int:
    """Delete facts that are at least ``years`` old and return the number deleted.

    Fully expired year partitions are counted from their Parquet footers and dropped from the table metadata. Files
    without expired rows are not rewritten.
    """
    cutoff = upkeep.get_retention_cutoff(as_of, years)
    filter_expired = partial(upkeep.expired_facts, as_of=as_of, years=years)
    expired_partitions, table = _split_partitions_at_cutoff(store, cutoff)
    expired_count = (
        store.read(expired_partitions)
        .select()
        .union(filter_expired(store.read(table)).select())
        .count()
    )
    log.info("retention deletes %d facts dated up to %s", expired_count, cutoff)
    if expired_count:
        affected, unaffected = store.split(table, filter_expired)
        filter_retained = partial(upkeep.retained_facts, as_of=as_of, years=years)
        rewritten = (
            [rewrite_facts(store, affected, filter_retained)] if affected.paths else []
        )
        commit_rewritten(store, unaffected.plus(*rewritten))
    return expired_count


@followed_by_sql_tables
def remove_duplicates(store: Store, batch_files: int = MAX_FILES_PER_BATCH) -> int:
    """Deduplicate facts by stock and date, keeping the first one loaded, and return the number deleted.

    Only files containing duplicates are rewritten, ``batch_files`` at a time with a commit after each batch, so an
    interrupted run keeps its progress. A table without duplicates needs a single scan of two columns, and year
    partitions unchanged since the last cleanup are skipped.
    """
    duplicate_groups_df = materialize(
        upkeep.duplicate_groups(store.read(_get_partitions_to_clean(store)))
    )
    if duplicate_count := duplicate_groups_df.agg(F.sum(F.col("cnt") - 1)).first()[0]:
        _delete_facts(store, duplicate_groups_df, date.min, batch_files)
    _mark_partitions_cleaned(store)
    return duplicate_count or 0


@followed_by_sql_tables
def lay_out_facts(store: Store, target_bytes: int = CLUSTERED_FILE_BYTES) -> None:
    """Cluster all facts to improve data skipping for filters on date, high volume, stock, sector, tier or country."""
    facts_df = store.read(FACTS.name)
    num_partitions = max(
        store.spark.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(facts_df) / target_bytes),
    )
    commit_rewritten(store, write_facts(store, facts_df, num_partitions))


def cluster_facts(store: Store, target_bytes: int = CLUSTERED_FILE_BYTES) -> None:
    """Apply :func:`lay_out_facts` and refresh the table's statistics."""
    lay_out_facts(store, target_bytes)
    refresh_statistics(store, [FACTS])


def _inspect_warehouse(
    store: Store, as_of: date, retain_years: int
) -> tuple[InspectionResult, DataFrame]:
    """Return the inspection result and the materialized duplicate groups, which the delete step can reuse."""
    warehouse = Warehouse.of(store)
    storage, superseded, coverage, preview, duplicate_groups_df = run_concurrently(
        store.spark,
        lambda: housekeeping.storage_report(store).collect(),
        lambda: housekeeping.obsolete_file_summary(store).first(),
        lambda: housekeeping.fact_coverage(warehouse).first(),
        lambda: housekeeping.retention_preview(warehouse, as_of, retain_years).first(),
        lambda: materialize(
            upkeep.duplicate_groups(store.read(_get_partitions_to_clean(store)))
        ),
    )
    for table in storage:
        log.info(
            "%s: %d rows, %d bytes", table.table_name, table.row_count, table.size_bytes
        )
    is_retained = ~upkeep.is_expired(as_of, retain_years)
    group_count, duplicate_count = duplicate_groups_df.agg(
        F.count("*"), F.sum(F.when(is_retained, F.col("cnt") - 1))
    ).first()
    return (
        InspectionResult(
            storage,
            *superseded,
            *coverage,
            group_count,
            preview.rows_to_delete,
            duplicate_count or 0,
        ),
        duplicate_groups_df,
    )


def _run_compaction_step(store: Store) -> str:
    delta_count = sum(report.deltas_before for report in compact_deltas(store))
    return f"folded {delta_count} deltas and merged {compact_tables(store)} small files"


def _run_statistics_step(store: Store) -> str:
    refresh_statistics(store)
    return "refreshed"


def _run_summaries_step(store: Store) -> str:
    failed = [
        status.summary_name
        for status in refresh_summaries(store)
        if not status.populated
    ]
    return f"failed: {', '.join(failed)}" if failed else "refreshed"


def _split_partitions_at_cutoff(store: Store, cutoff: date) -> tuple[Table, Table]:
    """Split the facts into year partitions ending on or before ``cutoff`` and the rest, without listing files."""
    table = store.table(FACTS.name)
    expired = remaining = replace(table, paths=())
    for year, partition in store.partitions(table).items():
        if (
            year is not None
            and int(year) != UNDATED_PARTITION
            and date(int(year), 12, 31) <= cutoff
        ):
            expired = expired.plus(partition)
        else:
            remaining = remaining.plus(partition)
    return expired, remaining if expired.paths else table


def _get_partitions_to_clean(store: Store, cutoff: date = date.min) -> Table:
    """Return the partitions that may have new duplicates since the last cleanup, plus the one containing ``cutoff``.

    Facts with the same stock and date share a year partition, so an unchanged partition stays deduplicated.
    Unpartitioned files can contain any date: they are included whenever any year is, and if they have changed, the
    whole table is returned.
    """
    table = store.table(FACTS.name)
    cleaned_fingerprints = store.mark(_DEDUPLICATED_MARKER) or ()
    partitions = store.partitions(table)
    changed_years = {
        year
        for year, partition in partitions.items()
        if partition.fingerprint not in cleaned_fingerprints
    }
    if None in changed_years:
        return table
    years = changed_years | {str(cutoff.year)} if cutoff > date.min else changed_years
    years_to_scan = years and years | {None}
    return replace(table, paths=()).plus(
        *(partition for year, partition in partitions.items() if year in years_to_scan)
    )


def _mark_partitions_cleaned(store: Store) -> None:
    fingerprints = sorted(
        partition.fingerprint
        for partition in store.partitions(store.table(FACTS.name)).values()
    )
    if fingerprints != store.mark(_DEDUPLICATED_MARKER):
        store.commit(marks={_DEDUPLICATED_MARKER: fingerprints})


def _delete_facts(
    store: Store,
    duplicate_groups_df: DataFrame,
    cutoff: date,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> None:
    """Delete all but the first fact of each duplicate group and all facts dated on or before ``cutoff``.

    Each affected file is rewritten only once.
    """
    expired_partitions, remaining_partitions = _split_partitions_at_cutoff(
        store, cutoff
    )
    if expired_partitions.paths:
        commit_rewritten(store, remaining_partitions)
    table = _get_partitions_to_clean(store, cutoff)
    first_keys_df = materialize(
        upkeep.get_first_fact_keys(store.read(table), duplicate_groups_df)
    )
    should_delete = F.col("is_duplicate") | dates.is_date_key_in_range(last=cutoff)

    def filter_retained(facts_df: DataFrame) -> DataFrame:
        return (
            upkeep.mark_duplicates(facts_df, first_keys_df)
            .filter(~should_delete)
            .drop("is_duplicate")
        )

    files_df = store.files_with(
        table,
        lambda facts_df: upkeep.mark_duplicates(facts_df, first_keys_df).filter(
            should_delete
        ),
    )
    for paths in _batch_file_paths(files_df, batch_files):
        affected, unaffected = store.split_files(store.table(FACTS), paths)
        commit_rewritten(
            store, unaffected.plus(rewrite_facts(store, affected, filter_retained))
        )


def _batch_file_paths(files_df: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield the ``path`` values in batches of ``batch_size``, assigned in path order to keep directories together."""
    file_count = files_df.count()
    numbered_df = (
        write_scratch_table(with_global_row_number(files_df, ["path"]), "files")
        if file_count > batch_size
        else None
    )
    for start in range(0, file_count, batch_size):
        batch_df = (
            files_df
            if numbered_df is None
            else numbered_df.filter(
                F.col("position").between(start + 1, start + batch_size)
            )
        )
        yield [row.path for row in batch_df.collect()]

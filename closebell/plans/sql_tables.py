"""Publish the star schema as catalog tables for ad-hoc SQL, refreshing planner statistics after loads and cleanups."""

import hashlib
import logging
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import asdict
from functools import partial, wraps

from pyspark.sql import DataFrame

from closebell.operators.dimensions import build_calendar
from closebell.plans.concurrency import run_concurrently
from closebell.plans.fact_files import commit_rewritten, rewrite_facts
from closebell.plans.statistics import compute_current_statistics
from closebell.schemas import DATES, FACTS, STAR_TABLES, TableSchema
from closebell.sources import filesystem
from closebell.sources.literals import create_literal_df
from closebell.sources.sql_catalog import (
    ColumnStatistics,
    SqlDatabase,
    TableStatistics,
    get_planner_statistics,
)
from closebell.sources.store import Store, Table

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (DATES, *STAR_TABLES)

_DATABASE_MARKER = "sql_database"
_within_job = ContextVar("within_job", default=False)


def publish_sql_tables(store: Store, database: str | None = None) -> SqlDatabase:
    """Register the calendar, dimension and fact tables in the catalog, and compute their row and column statistics.

    The tables are created in ``database``, which defaults to the one used previously or a name derived from the store
    root. It becomes the session's current database, temporary views that would shadow its tables are dropped, and
    cost-based optimization is enabled. From then on, each job that modifies the store refreshes the table definitions
    and statistics when it finishes. A changed dimension is reanalysed in full; for the fact table, only the directories
    that the job wrote are scanned.
    """
    database_name = (
        database
        or store.mark(_DATABASE_MARKER)
        or f"closebell_{hashlib.sha256(store.root.encode()).hexdigest()[:8]}"
    )
    if DATES.name not in store.tables:
        store.commit(store.write(DATES.name, build_calendar(store.spark)))
    sql_database = _get_database(store, database_name)
    sql_database.use()
    _sync_catalog(store, sql_database)
    if store.mark(_DATABASE_MARKER) != database_name:
        store.commit(marks={_DATABASE_MARKER: database_name})
    for schema in PUBLISHED_TABLES:
        store.spark.catalog.dropTempView(schema.name)
    return sql_database


def followed_by_sql_tables[Result](job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to sync the published tables once when it finishes, not after each commit or nested job."""

    @wraps(job)
    def wrapper(store: Store, *args, **kwargs) -> Result:
        is_nested = _within_job.get()
        token = _within_job.set(True)
        try:
            result = job(store, *args, **kwargs)
        finally:
            _within_job.reset(token)
        if (
            not is_nested
            and (database_name := store.mark(_DATABASE_MARKER))
            and _get_database(store, database_name).exists()
        ):
            _sync_catalog(store, _get_database(store, database_name))
        return result

    return wrapper


def get_key_statistics(database: SqlDatabase) -> DataFrame:
    """Return the actual row count and the planner statistics for each key column of the published tables."""

    def collect_table_stats(schema: TableSchema) -> list[dict]:
        table_df = database.spark.table(database.qualified(schema.name))
        table_info = {"table_name": schema.name, "row_count": table_df.count()}
        planner_stats = get_planner_statistics(
            table_df.select([name for name in schema.columns if name.endswith("_key")])
        )
        return [
            table_info | {"column_name": name} | asdict(stats)
            for name, stats in planner_stats.items()
        ]

    rows_per_table = run_concurrently(
        database.spark,
        *(partial(collect_table_stats, schema) for schema in PUBLISHED_TABLES),
    )
    ddl = """table_name string, column_name string, row_count bigint, planner_rows bigint, null_count bigint,
        min_value bigint, max_value bigint, distinct_estimate bigint"""
    return create_literal_df(
        database.spark, ddl, (row for rows in rows_per_table for row in rows)
    )


def _get_database(store: Store, name: str) -> SqlDatabase:
    return SqlDatabase(store.spark, name, f"{store.root}/_catalog")


def _sync_catalog(store: Store, database: SqlDatabase) -> None:
    """Redefine and reanalyse the tables whose files have changed."""

    def sync_table(schema: TableSchema) -> None:
        if database.state(schema.name) != store.table(schema).fingerprint:
            table = _rewrite_partial_folders(store, store.table(schema))
            locations = {
                path: year
                for year, partition in store.partitions(table).items()
                for path in partition.paths
            }
            database.define(
                schema,
                locations,
                table.fingerprint,
                _get_fact_statistics(store) if schema is FACTS else None,
            )
            log.info(
                "published %s with fresh statistics", database.qualified(schema.name)
            )

    run_concurrently(
        store.spark, *(partial(sync_table, schema) for schema in PUBLISHED_TABLES)
    )


def _get_fact_statistics(store: Store) -> TableStatistics:
    stats_rows, (size_bytes,) = run_concurrently(
        store.spark,
        lambda: compute_current_statistics(store, [FACTS]).collect(),
        store.files(store.table(FACTS)).selectExpr("coalesce(sum(length), 0)").first,
    )
    stat_names = (
        "row_count",
        "null_count",
        "min_value",
        "max_value",
        "distinct_estimate",
    )
    column_stats = {
        row.column_name: ColumnStatistics(*(row[name] for name in stat_names))
        for row in stats_rows
    }
    return TableStatistics(stats_rows[0].row_count, size_bytes, column_stats)


def _rewrite_partial_folders(store: Store, table: Table) -> Table:
    """Rewrite the files left by a partial rewrite, because the catalog can't reference only part of a directory."""
    file_paths = [
        path
        for path in table.paths
        if path.endswith(".parquet") and filesystem.is_file(store.spark, path)
    ]
    is_single_unpartitioned_path = len(table.paths) == 1 and None in store.partitions(
        table
    )
    if not file_paths or is_single_unpartitioned_path:
        return table
    affected, unaffected = store.split_files(table, file_paths)
    if table.name == FACTS.name:
        consolidated = unaffected.plus(rewrite_facts(store, affected, lambda df: df))
    else:
        consolidated = unaffected.plus(store.write(table.name, store.read(affected)))
    commit_rewritten(store, consolidated)
    return consolidated

"""Inspect and maintain the warehouse tables."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.plans import maintenance, summaries
from closebell.queries import DEFAULT_AS_OF
from closebell.reports import housekeeping, skipping
from closebell.schemas import FACTS
from closebell.sources.literals import create_literal_df
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse


def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and size in bytes of each warehouse table, with a rating of the total size."""
    return housekeeping.storage_report(Store(spark, folder))


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, approximate distinct count and min/max of every dimension and fact column."""
    return housekeeping.table_statistics(Warehouse.open(spark, folder))


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of load and cleanup runs so far, and the loads remaining until the next cleanup."""
    return housekeeping.run_log_summary(Warehouse.open(spark, folder))


def fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of facts with a valid date and the date range they cover."""
    return housekeeping.fact_coverage(Warehouse.open(spark, folder))


def retention_preview(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the facts that the default five-year retention policy would delete."""
    return housekeeping.retention_preview(Warehouse.open(spark, folder), as_of)


def refresh_summaries(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Recompute and write the three summary tables, and return the status of each."""
    statuses = summaries.refresh_summaries(Store.working_copy(spark, folder, target))
    return create_literal_df(
        spark,
        "summary_name string, populated boolean, row_count bigint",
        map(asdict, statuses),
    )


def maintenance_dry_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compact and refresh without deleting, and return a one-row report of what a cleanup run would find."""
    report = maintenance.run_maintenance(
        Store.working_copy(spark, folder, target), as_of
    )
    schema = """dated_rows bigint, oldest_date date, newest_date date, duplicate_groups bigint,
        rows_to_delete bigint, rows_after bigint"""
    return create_literal_df(
        spark, schema, [vars(report.found) | {"rows_after": report.rows_after}]
    )


def maintenance_clean(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete expired and duplicate facts, compact and refresh, and return the remaining facts."""
    store = Store.working_copy(spark, folder, target)
    maintenance.run_maintenance(store, as_of, clean=True)
    return store.read(FACTS).select(
        "price_key",
        "date_key",
        "stock_key",
        "sector_key",
        "open_price",
        "close_price",
        "volume",
        "daily_return_pct",
    )


def apply_retention(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    years: int = 3,
) -> DataFrame:
    """Delete facts older than ``years`` years, and return the deleted and remaining row counts per year."""
    store = Store.working_copy(spark, folder, target)
    warehouse_before = Warehouse.of(store)
    maintenance.apply_retention(store, as_of, years)
    return housekeeping.yearly_deletion_counts(warehouse_before, Warehouse.of(store))


def remove_duplicates(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate facts by stock and date, keeping the first loaded; return deleted and remaining counts per year."""
    store = Store.working_copy(spark, folder, target)
    warehouse_before = Warehouse.of(store)
    maintenance.remove_duplicates(store)
    return housekeeping.yearly_deletion_counts(warehouse_before, Warehouse.of(store))


def cluster_facts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster the facts for lookups by date, volume, stock and segment, and return the new files' control totals."""
    store = Store.working_copy(spark, folder, target)
    maintenance.cluster_facts(store)
    return housekeeping.yearly_control_totals(Warehouse.of(store))


def skipping_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the share of facts each lookup type scans before (``stored``) and after (``laid_out``) clustering."""
    store = Store.working_copy(spark, folder, target)
    baseline_df = skipping.skipping_report(store).select(
        F.lit("stored").alias("layout"), "*"
    )
    maintenance.lay_out_facts(store)
    return baseline_df.union(
        skipping.skipping_report(store).select(F.lit("laid_out"), "*")
    )

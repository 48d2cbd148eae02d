"""Data quality checks and audits of the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import upkeep, versions
from closebell.plans import dimensions, runs
from closebell.queries import DEFAULT_AS_OF
from closebell.reports import audits, verification
from closebell.schemas import LOOKUP_KEYS
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse


def verify_warehouse(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the 31 standard checks and return each pass/fail result. Also log the totals and any failures."""
    return runs.verify(Warehouse.open(spark, folder), as_of)


def verify_warehouse_strict(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run six additional checks for data quality issues that the standard checks can miss."""
    return verification.run_checks(
        Warehouse.open(spark, folder), verification.strict_checks(), as_of
    ).drop("check_no")


def verification_summary(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a one-row summary of how many standard checks failed and which ones, for use by a scheduler."""
    return verification.verification_summary(
        verification.verification_report(Warehouse.open(spark, folder), as_of)
    )


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invalid and missing prices in the fact table."""
    return audits.quality_summary(Warehouse.open(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact and stock dimension values that violate a not-null, foreign key or length constraint."""
    return audits.constraint_violations(Warehouse.open(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate primary and natural keys in each table."""
    return audits.key_violations(Warehouse.open(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (stock, date) keys that have duplicate facts, ordered by descending count."""
    duplicates_df = materialize(
        upkeep.duplicate_groups(Warehouse.open(spark, folder).facts)
    )
    return duplicates_df.orderBy(F.desc("cnt"), "stock_key", "date_key")


def conflicting_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate (stock, date) keys whose facts conflict, where deduplication would drop a correction."""
    return audits.conflicting_bars(Warehouse.open(spark, folder))


def derived_measure_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored price changes, returns and spreads that don't match those recomputed from the prices."""
    return audits.derived_measure_mismatches(Warehouse.open(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness and freshness of each symbol's price history."""
    return audits.symbol_coverage(Warehouse.open(spark, folder))


def calendar_coverage(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension, and return each date with its fact count, stock count and gap flag."""
    store = Store.working_copy(spark, folder, target)
    dimensions.store_calendar(store)
    coverage_df = audits.calendar_coverage(Warehouse.of(store))
    return coverage_df.withColumns(
        {
            name: F.col(name).cast("int")
            for name, dtype in coverage_df.dtypes
            if dtype == "smallint"
        }
    )


def version_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies whose SCD Type 2 version history is inconsistent."""
    return audits.version_history_audit(Warehouse.open(spark, folder))


def stock_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's versions with their sequence number, flagging the version that loads use."""
    return versions.get_version_history(Warehouse.open(spark, folder).stocks)


def current_stock_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five dimension keys that a load assigns to each symbol's bars."""
    return versions.get_current_versions(Warehouse.open(spark, folder).stocks).select(
        "symbol", "stock_key", *LOOKUP_KEYS
    )

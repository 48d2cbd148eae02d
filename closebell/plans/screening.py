"""Quarantine input records with too many or too few fields, so that loads never see values in the wrong columns.

The CSV readers flag these records. Batch loads and streams commit them to a shared table along with their own changes,
and :func:`screen_files` does the same before a load.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebell.plans.concurrency import run_concurrently
from closebell.schemas import COMPANY_LINES, MALFORMED_RECORDS, PRICE_LINES
from closebell.sources.csv_files import MALFORMED
from closebell.sources.store import Store, Table

log = logging.getLogger(__name__)

PASSED = "passed"
# Maps each source's record ID column to the source name.
SOURCE_NAMES = {PRICE_LINES.key: "prices", COMPANY_LINES.key: "companies"}


@dataclass(frozen=True)
class ScreeningReport:
    """Record counts for one screened source. The records that passed are in ``table``, ready to load."""

    source: str
    table: str
    records_read: int
    records_passed: int
    records_quarantined: int


def screen_files(store: Store, *sources: DataFrame) -> list[ScreeningReport]:
    """Store the well-formed records from a price source, a company source or one of each, and quarantine the rest.

    Files are parsed once, with records counted in the same pass, and everything is written in a single commit. Records
    that pass overwrite those of the previous screening. Screening the same files again does not quarantine any record
    twice.
    """
    reports, passed_tables, malformed_tables = zip(
        *run_concurrently(
            store.spark, *(partial(_write_by_status, store, df) for df in sources)
        )
    )
    store.commit(
        *passed_tables, *quarantine_malformed(store, *map(store.read, malformed_tables))
    )
    for report in reports:
        log.log(
            logging.WARNING if report.records_quarantined else logging.INFO,
            "screened files: %s",
            report,
        )
    return list(reports)


def filter_well_formed(df: DataFrame) -> DataFrame:
    """Drop the lines that a CSV reader flagged as malformed. Data from other sources is returned unchanged."""
    return (
        df.filter(F.col(MALFORMED).isNull()).drop(MALFORMED)
        if MALFORMED in df.columns
        else df
    )


def quarantine_malformed(store: Store, *sources: DataFrame) -> list[Table]:
    """Append the malformed records in ``sources`` to the quarantine table and return it for the caller to commit.

    Returns an empty list if there are no malformed records.
    """
    malformed_dfs = [
        _get_malformed_records(df) for df in sources if MALFORMED in df.columns
    ]
    if (
        not malformed_dfs
        or (malformed_df := reduce(DataFrame.union, malformed_dfs)).isEmpty()
    ):
        return []
    log.warning(
        "some records are malformed and will not be loaded; see table %s",
        MALFORMED_RECORDS.name,
    )
    existing_table = store.table(MALFORMED_RECORDS)
    new_records_df = (
        malformed_df.exceptAll(store.read(existing_table))
        if existing_table.paths
        else malformed_df
    )
    return [store.appended(store.write(MALFORMED_RECORDS.name, new_records_df))]


def _write_by_status(
    store: Store, records: DataFrame
) -> tuple[ScreeningReport, Table, Table]:
    """Write the records partitioned by status, and return the report, the well-formed table and the malformed table."""
    source = SOURCE_NAMES[_get_id_column(records)]
    observation = Observation()
    classified_df = records.withColumn(
        "status", F.coalesce(F.col(MALFORMED)["reason"], F.lit(PASSED))
    ).observe(
        observation,
        F.count("*").alias("records_read"),
        F.count_if(F.col("status") == PASSED).alias("records_passed"),
        F.count(MALFORMED).alias("records_quarantined"),
    )
    screened_table = store.write(f"screened_{source}", classified_df, ["status"])
    partitions = store.partitions(screened_table)
    empty_table = replace(screened_table, paths=())
    passed_table = replace(
        partitions.pop(PASSED, empty_table),
        ddl=records.drop(MALFORMED).schema.toNullable().toDDL(),
    )
    return (
        ScreeningReport(source, screened_table.name, **observation.get),
        passed_table,
        empty_table.plus(*partitions.values()),
    )


def _get_malformed_records(df: DataFrame) -> DataFrame:
    id_column = _get_id_column(df)
    malformed_df = df.filter(F.col(MALFORMED).isNotNull()).select(
        F.col(id_column).alias("record_id"), f"{MALFORMED}.*"
    )
    return MALFORMED_RECORDS.conform(
        malformed_df.withColumn("source", F.lit(SOURCE_NAMES[id_column]))
    )


def _get_id_column(df: DataFrame) -> str:
    (id_column,) = SOURCE_NAMES.keys() & df.columns
    return id_column

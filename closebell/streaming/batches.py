"""Read a landing directory as a stream and commit its micro-batches to a store exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.ordering import with_sequential_id
from closebell.plans.screening import quarantine_malformed, filter_well_formed
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.schemas import TableSchema
from closebell.sources import csv_files, filesystem
from closebell.sources.scratch import materialize
from closebell.sources.store import Change, Store

log = logging.getLogger(__name__)

_UNNUMBERED_FILE = "_unnumbered_file"
_IDS_PER_BATCH = 2**42


def read_landing(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a landing directory or glob, oldest first, using the declared schema.

    CSV files are validated as in a batch load, and :func:`process_available` quarantines their malformed records.
    """
    # By default Spark ignores files more than a week older than the newest one, which could skip restored files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        return csv_files.read_validated_csv(reader, path, schema)
    return reader.schema(schema.ddl).format(file_format).load(path)


def read_staged_landing(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_landing`, but for staged CSV files that have no record ID or arrival timestamp.

    These must be the first two columns of ``schema``. The timestamp is the file's modification time, and
    :func:`process_available` assigns IDs that increase across batches.
    """
    (id_col, _), (arrival_col, arrival_type), *data_columns = schema.columns.items()
    stream_df = read_landing(
        spark,
        path,
        TableSchema(schema.name, dict(data_columns)),
        "csv",
        files_per_batch,
    )
    return stream_df.selectExpr(
        f"bigint(null) as {id_col}",
        f"cast(_metadata.file_modification_time as {arrival_type}) as {arrival_col}",
        "*",
        f"struct(_metadata.file_modification_time, _metadata.file_path) as {_UNNUMBERED_FILE}",
    )


def stream_table(spark: SparkSession, folder: str, schema: TableSchema) -> DataFrame:
    """Stream ``<table>.parquet`` from ``folder``, whether it is a single file or a landing directory."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return read_landing(spark, f"{folder}/{{{schema.name}}}.parquet", schema)


@followed_by_sql_tables
def process_available(
    store: Store, name: str, stream: DataFrame, apply: Callable[[DataFrame], Change]
) -> None:
    """Process all data that has arrived since the stream ``name`` last ran on this store, then stop.

    ``apply`` writes the tables that a batch changes. They are committed atomically with the batch ID, which makes
    replays after a restart idempotent: a batch that was already committed is skipped.
    """
    progress_key = f"stream.{name}"
    checkpoint_path = f"{store.root}/_streams/{name}"
    if store.mark(progress_key) is not None and not filesystem.exists(
        store.spark, checkpoint_path
    ):
        raise RuntimeError(
            f"stream {name} has run before, but its checkpoint {checkpoint_path} is missing"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.mark(progress_key):
            log.info("stream %s: batch %d is already committed", name, batch_id)
            return
        records_df = _materialize_csv_batch(batch_df, batch_id)
        change = apply(filter_well_formed(records_df))
        store.commit(
            *change.tables,
            *quarantine_malformed(store, records_df),
            marks={**change.marks, progress_key: batch_id},
        )
        log.info("stream %s: committed batch %d", name, batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _materialize_csv_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Materialize a CSV batch and assign record IDs if missing. Other formats are cheap to re-read and pass through."""
    if _UNNUMBERED_FILE not in batch_df.columns:
        return (
            materialize(batch_df)
            if csv_files.MALFORMED in batch_df.columns
            else batch_df
        )
    id_col = batch_df.columns[0]
    indexed_df = with_sequential_id(batch_df, [_UNNUMBERED_FILE], id_col)
    return indexed_df.withColumn(id_col, F.col(id_col) + batch_id * _IDS_PER_BATCH)

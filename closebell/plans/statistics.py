"""Incrementally maintained column statistics, whose refresh cost scales with the changed data, not the table size.

Written folders are immutable, so each is profiled once: row count, null count, min/max and an HLL sketch of its
distinct values. All of these are mergeable. Table statistics are aggregated from the folder statistics, so an append
scans only the new folders, and expiring a whole year scans none.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.reports.housekeeping import (
    compute_column_sketches,
    add_distinct_estimates,
)
from closebell.schemas import STAR_TABLES, TableSchema
from closebell.sources.literals import create_literal_df
from closebell.sources.store import Store, Table

log = logging.getLogger(__name__)

_COLUMN_ID_FIELDS = {"table_name": "string", "column_name": "string"}
_COUNT_FIELDS = {"row_count": "bigint", "null_count": "bigint"}
_RANGE_FIELDS = {"min_value": "decimal(28,4)", "max_value": "decimal(28,4)"}

STATISTICS = TableSchema(
    "table_statistics",
    {
        **_COLUMN_ID_FIELDS,
        **_COUNT_FIELDS,
        "distinct_estimate": "bigint",
        **_RANGE_FIELDS,
    },
)
FOLDER_STATISTICS = TableSchema(
    "folder_statistics",
    {
        "folder": "string",
        **_COLUMN_ID_FIELDS,
        **_COUNT_FIELDS,
        "sketch": "binary",
        **_RANGE_FIELDS,
    },
)

_PROFILED_FOLDERS_MARKER = "measured_folders"
# Captures the write ID and partition, which are identical in paths and URIs. Files not written by a store map to "".
_FOLDER_NAME_PATTERN = re.compile(r".*[/=](v[0-9a-f]{32}(?:/\w+=\w+)?)(?:/[^/]+)?$|")


def refresh_statistics(
    store: Store, tables: Sequence[TableSchema] = STAR_TABLES
) -> DataFrame:
    """Replace the stored column statistics of ``tables`` and return their drift (see :func:`compute_statistics_drift`)."""
    table_filter = F.col("table_name").isin([schema.name for schema in tables])
    previous_df = store.read(STATISTICS)
    updated_df = compute_current_statistics(store, tables).union(
        previous_df.filter(~table_filter)
    )
    store.commit(store.write(STATISTICS.name, updated_df.hint("rebalance")))
    return compute_statistics_drift(
        previous_df, store.read(STATISTICS).filter(table_filter)
    )


def compute_current_statistics(
    store: Store, tables: Sequence[TableSchema] = STAR_TABLES
) -> DataFrame:
    """Compute the same statistics as ``housekeeping.table_statistics``, scanning only folders not yet profiled.

    Counts and min/max values are exact. A value that occurs in several folders counts once in the distinct estimate.
    """
    refresh_folder_statistics(store, tables)
    columns = [
        {"table_name": schema.name, "column_name": name}
        for schema in tables
        for name in schema.columns
    ]
    zero_counts_df = create_literal_df(
        store.spark,
        FOLDER_STATISTICS.ddl,
        (column | dict.fromkeys(_COUNT_FIELDS, 0) for column in columns),
    )
    folder_stats_df = store.read(FOLDER_STATISTICS).filter(
        F.col("table_name").isin([schema.name for schema in tables])
    )
    return add_distinct_estimates(
        _merge_sketches(folder_stats_df.union(zero_counts_df))
    )


def refresh_folder_statistics(
    store: Store, tables: Sequence[TableSchema] = STAR_TABLES
) -> None:
    """Profile the folders of ``tables`` that are new or have lost a file, and drop the statistics of removed folders."""
    folders = {
        schema.name: _split_by_folder(store, store.table(schema)) for schema in tables
    }
    stored_fingerprints = store.mark(_PROFILED_FOLDERS_MARKER) or {}
    fingerprints = stored_fingerprints | {
        name: {folder: part.fingerprint for folder, part in parts.items()}
        for name, parts in folders.items()
    }
    if fingerprints == stored_fingerprints:
        return

    def is_profiled(table_name: str, folder: str) -> bool:
        return (
            stored_fingerprints.get(table_name, {}).get(folder)
            == fingerprints[table_name][folder]
        )

    def profile_changed_folders(schema: TableSchema) -> DataFrame:
        changed_parts = [
            part
            for folder, part in folders[schema.name].items()
            if not is_profiled(schema.name, folder)
        ]
        log.info(
            "measuring %d of the %d folders of %s",
            len(changed_parts),
            len(folders[schema.name]),
            schema.name,
        )
        return _build_folder_sketches(
            store.read(replace(store.table(schema), paths=()).plus(*changed_parts)),
            schema,
        )

    valid_folders = (
        {"table_name": name, "folder": folder}
        for name in fingerprints
        for folder in fingerprints[name]
        if is_profiled(name, folder)
    )
    valid_folders_df = create_literal_df(
        store.spark, "folder string, table_name string", valid_folders
    )
    retained_stats_df = store.read(FOLDER_STATISTICS).join(
        valid_folders_df, valid_folders_df.columns, "left_semi"
    )
    new_stats_dfs = (
        profile_changed_folders(schema)
        for schema in tables
        if fingerprints[schema.name] != stored_fingerprints.get(schema.name)
    )
    folder_stats_df = FOLDER_STATISTICS.conform(
        reduce(DataFrame.unionByName, new_stats_dfs, retained_stats_df)
    )
    store.commit(
        store.write(FOLDER_STATISTICS.name, folder_stats_df.hint("rebalance")),
        marks={_PROFILED_FOLDERS_MARKER: fingerprints},
    )


def compute_statistics_drift(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Join each column's statistics to its previous ones, which are suffixed ``_before`` and null if there were none.

    ``range_widened`` flags a value outside the previous min/max, e.g. when a feed changes units. ``more_nulls`` flags
    a higher null rate, e.g. when a feed drops a field.
    """
    suffixed_df = previous_df.toDF(
        *(
            name if name in _COLUMN_ID_FIELDS else f"{name}_before"
            for name in previous_df.columns
        )
    )
    return current_df.join(suffixed_df, list(_COLUMN_ID_FIELDS), "left").selectExpr(
        "*",
        "(min_value < min_value_before or max_value > max_value_before) is true as range_widened",
        "(try_divide(null_count, row_count) > try_divide(null_count_before, row_count_before)) is true as more_nulls",
    )


def _split_by_folder(store: Store, table: Table) -> dict[str, Table]:
    """Split a table by the folders that contain its files, using only the file paths."""
    paths_by_folder = defaultdict(list)
    for path in (
        path for part in store.partitions(table).values() for path in part.paths
    ):
        paths_by_folder[_FOLDER_NAME_PATTERN.match(path)[1] or ""].append(path)
    return {
        folder: replace(table, paths=tuple(sorted(paths)))
        for folder, paths in paths_by_folder.items()
    }


def _build_folder_sketches(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Build column sketches per folder, aggregating per file first to spread a large folder across many tasks."""
    file_sketches_df = compute_column_sketches(
        df.withColumn("_file", F.input_file_name()), schema, "_file"
    )
    return _merge_sketches(
        file_sketches_df.withColumn(
            "folder", F.regexp_extract("_file", _FOLDER_NAME_PATTERN.pattern, 1)
        ),
        "folder",
    )


def _merge_sketches(sketches_df: DataFrame, *group_keys: str) -> DataFrame:
    return sketches_df.groupBy(*group_keys, *_COLUMN_ID_FIELDS).agg(
        *(F.sum(count_col).alias(count_col) for count_col in _COUNT_FIELDS),
        F.hll_union_agg("sketch").alias("sketch"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )

"""Register stored tables as external tables in the session catalog, with statistics for the cost-based optimizer.

The catalog only references the store's directories. A metastore is supported but not required.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.layout import PARTITION_COLUMN
from closebell.schemas import TIMESTAMP_TYPE, TableSchema

# A table that spans several directories has one partition per directory, indexed by this trailing column.
FOLDER = "stored_folder"

_STATE_PROPERTY = "closebell.state"
_PLANNER_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}


@dataclass(frozen=True)
class ColumnStatistics:
    """Planner statistics for a column. Unknown values are None, and string columns have no min or max."""

    planner_rows: int | None
    null_count: int | None = None
    min_value: object = None
    max_value: object = None
    distinct_estimate: int | None = None


@dataclass(frozen=True)
class TableStatistics:
    """Table statistics available without running ``ANALYZE TABLE``. Min and max values are numeric."""

    rows: int
    size_bytes: int
    columns: Mapping[str, ColumnStatistics]

    def with_years(self, years: Iterable[str]) -> "TableStatistics":
        """Return a copy with partition column statistics derived from the table's year partition values."""
        distinct_years = set(map(int, years))
        partition_stats = ColumnStatistics(
            self.rows, 0, min(distinct_years), max(distinct_years), len(distinct_years)
        )
        return replace(
            self, columns={**self.columns, PARTITION_COLUMN: partition_stats}
        )


def get_planner_statistics(df: DataFrame) -> dict[str, ColumnStatistics]:
    """Return per-column statistics from the DataFrame's optimized plan, without reading any data."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    # Estimates use the config of the thread's active session, which may differ from the DataFrame's session.
    session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        plan_stats = plan.stats()
    finally:
        session_class.setActiveSession(_unwrap_option(previous_session))

    def get_column_stats(index: int) -> ColumnStatistics:
        stats = _unwrap_option(
            plan_stats.attributeStats().get(plan.output().apply(index))
        )
        options = (
            (stats.nullCount(), stats.min(), stats.max(), stats.distinctCount())
            if stats
            else ()
        )
        return ColumnStatistics(*map(_unwrap_option, (plan_stats.rowCount(), *options)))

    return {name: get_column_stats(index) for index, name in enumerate(df.columns)}


class SqlDatabase:
    """A session catalog database whose external tables point to snapshots of stored tables."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self._folder = folder

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.name)

    def use(self) -> None:
        """Create the database if needed, set it as the current database, and enable cost-based optimization."""
        self.spark.sql(
            f"create database if not exists {_quote_identifier(self.name)} location {_quote_literal(self._folder)}"
        )
        self.spark.catalog.setCurrentDatabase(self.name)
        for setting, value in _PLANNER_SETTINGS.items():
            self.spark.conf.set(setting, value)

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def state(self, table: str) -> str | None:
        """Return the state that ``table`` was registered with, or None if the table does not exist.

        Raises ``FileExistsError`` if the table exists but was not published by closebell.
        """
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return None
        properties = dict(
            self.spark.sql(f"show tblproperties {self.qualified(table)}").collect()
        )
        if _STATE_PROPERTY not in properties:
            raise FileExistsError(
                f"{self.qualified(table)} exists and is not a published table"
            )
        return properties[_STATE_PROPERTY]

    def define(
        self,
        schema: TableSchema,
        locations: Mapping[str, str | None],
        state: str,
        stats: TableStatistics | None = None,
    ) -> None:
        """Create or replace an external table over the given directories or single file.

        ``locations`` maps each path to its year if it is a fact partition, or to None otherwise. The table is built
        under a staging name and then swapped in, so queries never see it without statistics. Computing those takes
        one scan unless ``stats`` is provided. Replacing an external table does not delete any files.
        """
        staging_table = f"{schema.name}__next"
        self._drop(staging_table)
        self._create(self.qualified(staging_table), schema, locations, state)
        # The planner fails when filtering on a TIMESTAMP_NTZ column that has statistics, so exclude those columns.
        columns = [
            name
            for name, dtype in self.spark.table(self.qualified(staging_table)).dtypes
            if dtype != TIMESTAMP_TYPE
        ]
        if stats:
            self._declare(
                staging_table,
                (
                    stats.with_years(locations.values())
                    if PARTITION_COLUMN in columns
                    else stats
                ),
                columns,
            )
        else:
            column_list = ", ".join(map(_quote_identifier, columns))
            self.spark.sql(
                f"analyze table {self.qualified(staging_table)} compute statistics for columns {column_list}"
            )
        self._drop(schema.name)
        self.spark.sql(
            f"alter table {self.qualified(staging_table)} rename to {self.qualified(schema.name)}"
        )

    def _declare(
        self, table: str, stats: TableStatistics, columns: Collection[str]
    ) -> None:
        """Record what ``analyze table`` would have found. SQL has no statement for that, so the catalog is called.

        Its argument is built from JSON, since the big integers in it can't be passed from Python.
        """
        column_stats = {
            name: _to_catalog_statistics(col_stat)
            for name, col_stat in stats.columns.items()
            if name in columns
        }
        stats_json = json.dumps(
            {
                "sizeInBytes": stats.size_bytes,
                "rowCount": stats.rows,
                "colStats": column_stats,
            }
        )
        jvm = self.spark._jvm
        session_state = self.spark._jsparkSession.sessionState()
        mapper = getattr(jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
        mapper.registerModule(
            getattr(jvm, "com.fasterxml.jackson.module.scala.DefaultScalaModule")()
        )
        stats_type = mapper.getTypeFactory().constructFromCanonical(
            "org.apache.spark.sql.catalyst.catalog.CatalogStatistics"
        )
        catalog_stats = getattr(jvm, "scala.Some")(
            mapper.readValue(stats_json, stats_type)
        )
        session_state.catalog().alterTableStats(
            session_state.sqlParser().parseTableIdentifier(self.qualified(table)),
            catalog_stats,
        )

    def _create(
        self,
        name: str,
        schema: TableSchema,
        locations: Mapping[str, str | None],
        state: str,
    ) -> None:
        properties = f"tblproperties ('{_STATE_PROPERTY}' = {_quote_literal(state)})"
        if list(locations.values()) == [None]:
            (path,) = locations
            self.spark.sql(
                f"create table {name} ({schema.ddl}) using parquet location {_quote_literal(path)} {properties}"
            )
            return
        # Partition pruning by year is only correct if every fact row is stored in its year's directory.
        partition_keys = (
            [FOLDER]
            if None in locations.values() or not locations
            else [PARTITION_COLUMN, FOLDER]
        )
        partition_ddl = ", ".join(f"{key} int" for key in partition_keys)
        self.spark.sql(
            f"create table {name} ({schema.ddl}) using parquet partitioned by ({partition_ddl})"
            f" location {_quote_literal(f'{self._folder}/{schema.name}')} {properties}"
        )
        partitions = []
        for index, (path, year) in enumerate(locations.items()):
            partition_spec = ", ".join(
                f"{key} = {({PARTITION_COLUMN: year, FOLDER: index})[key]}"
                for key in partition_keys
            )
            partitions.append(
                f"partition ({partition_spec}) location {_quote_literal(path)}"
            )
        if partitions:
            self.spark.sql(f"alter table {name} add {' '.join(partitions)}")

    def _drop(self, table: str) -> None:
        if self.state(table) is not None:
            self.spark.sql(f"drop table {self.qualified(table)}")


def _to_catalog_statistics(stats: ColumnStatistics) -> dict[str, object]:
    """Convert column statistics to the catalog's format.

    The catalog parses min and max by column type, so integer values must not have a decimal point.
    """
    bounds = {"min": stats.min_value, "max": stats.max_value}
    formatted_bounds = {
        key: f"{Decimal(value).normalize():f}"
        for key, value in bounds.items()
        if value is not None
    }
    return {
        "distinctCount": stats.distinct_estimate,
        "nullCount": stats.null_count,
        **formatted_bounds,
    }


def _unwrap_option(option):
    return option.get() if option.isDefined() else None


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from closebell.sources import scratch

SETTING_PREFIX = "spark.closebell.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC target. The database must support transactional DDL, as PostgreSQL and Derby do.

    ``connections`` limits concurrent insert tasks per table so that a large cluster can't overload the database.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5000
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, allow_trial: bool = False) -> Database:
        """The database named by ``spark.closebell.jdbc.url``, with ``.user`` and ``.password`` if they are set.

        With ``allow_trial`` and no URL, a single-process session gets an embedded Derby database to try the export
        on. Only that process sees it, so a cluster must always name a real one.
        """
        url = spark.conf.get(f"{SETTING_PREFIX}url", None)
        if url:
            credentials = {
                name: spark.conf.get(SETTING_PREFIX + name, None)
                for name in ("user", "password")
            }
            return cls(
                url,
                {
                    name: value
                    for name, value in credentials.items()
                    if value is not None
                },
            )
        if not (allow_trial and scratch.is_local(spark)):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        db_uri = urlparse(scratch.new_folder(spark, "database"))
        storage = "directory" if db_uri.scheme in ("", "file") else "memory"
        return cls(f"jdbc:derby:{storage}:{db_uri.path};create=true")

    def read(self, spark: SparkSession, table: str, **options) -> DataFrame:
        """Read a table or a parenthesized subquery. Pass Spark JDBC ``options`` to partition the read."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, dbtable=table, **self.properties, **options)
            .load()
        )

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table and batch-insert ``df`` from the executors."""
        write_options = {
            "batchsize": self.batch_size,
            "numPartitions": self.connections,
        }
        df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self.properties, **write_options
        ).save()

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        return self.read(spark, f"(select count(*) as n from {table}) counted").first()[
            0
        ]

    def swap_in(self, spark: SparkSession, staging_tables: Mapping[str, str]) -> None:
        """Replace tables in a single transaction. ``staging_tables`` maps each target table to its replacement."""
        rename_sql = (
            "rename table {} to {}"
            if self.url.startswith("jdbc:derby:")
            else "alter table {} rename to {}"
        )
        with self._transaction(spark) as connection:
            for target_table, staging_table in staging_tables.items():
                _drop_table_if_exists(connection, target_table)
                connection.createStatement().executeUpdate(
                    rename_sql.format(staging_table, target_table)
                )

    def discard(self, spark: SparkSession, tables: Iterable[str]) -> None:
        """Drop the tables left by an incomplete export."""
        with self._transaction(spark) as connection:
            for table in tables:
                _drop_table_if_exists(connection, table)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _drop_table_if_exists(connection, table: str) -> None:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    table_exists = result_set.next()
    result_set.close()
    if table_exists:
        connection.createStatement().executeUpdate(f"drop table {table}")

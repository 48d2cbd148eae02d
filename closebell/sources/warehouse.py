"""DataFrame access to the star schema, from a single consistent snapshot of a store."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.sources.store import Store, Table


class Warehouse:
    """The tables used by reports. Each is loaded lazily with ``read`` on first access."""

    def __init__(self, names: Iterable[str], read: Callable[[str], DataFrame]):
        self.names = frozenset(names)
        self.table = cache(read)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open the latest snapshot of a store, or a directory of ``<table>.parquet`` files."""
        return cls.of(Store(spark, folder))

    @classmethod
    def of(cls, store: Store, *pending_tables: Table) -> Warehouse:
        """Snapshot the store, overlaid with any uncommitted ``pending_tables``. Later commits are not visible."""
        tables = {
            table.name: table
            for table in (*store.tables.values(), *pending_tables)
            if table.format == "parquet"
        }

        def read(name: str) -> DataFrame:
            if name not in tables:
                raise FileNotFoundError(f"there is no table {name} in {store.root}")
            return store.read(tables[name])

        return cls(tables, read)

    @classmethod
    def from_frames(cls, dfs_by_name: Mapping[str, DataFrame]) -> Warehouse:
        """Create a warehouse from DataFrames keyed by table name, such as those read from a catalog or database."""
        return cls(dfs_by_name, dfs_by_name.__getitem__)

    def create_views(self, names: Iterable[str] | None = None) -> None:
        """Register the given tables (all by default) as temporary views for ``spark.sql``."""
        for name in self.names if names is None else names:
            self.table(name).createOrReplaceTempView(name)

    @property
    def facts(self) -> DataFrame:
        return self.table(schemas.FACTS.name)

    @property
    def stocks(self) -> DataFrame:
        return self.table(schemas.STOCKS.name)

    @property
    def current_stocks(self) -> DataFrame:
        return self.stocks.filter("is_current")

    @property
    def sectors(self) -> DataFrame:
        return self.table(schemas.SECTORS.name)

    @property
    def exchanges(self) -> DataFrame:
        return self.table(schemas.EXCHANGES.name)

    @property
    def countries(self) -> DataFrame:
        return self.table(schemas.COUNTRIES.name)

    @property
    def tiers(self) -> DataFrame:
        return self.table(schemas.TIERS.name)

    @property
    def run_log(self) -> DataFrame:
        return self.table(schemas.RUN_LOG.name)

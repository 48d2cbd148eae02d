"""Keyed merge-on-read tables maintained by streams, so a batch writes no more rows than it contains.

Each batch only appends a delta. Readers merge the deltas with the base table, and maintenance compacts them into it.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import exact
from closebell.operators.upkeep import filter_to_incoming_dates
from closebell.plans.concurrency import run_concurrently
from closebell.schemas import PERCENT_TYPE, PRICE_TYPE, TableSchema
from closebell.sources.store import Store, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeltaCompactionReport:
    """A live table's pending delta count and stored row count (base plus deltas), before and after compaction."""

    table_name: str
    deltas_before: int
    rows_before: int
    deltas_after: int
    rows_after: int


@dataclass(frozen=True)
class LiveTable:
    """A table whose rows are merged by natural key. The first key column must be a date or date key.

    Columns in ``summed`` are summed. The other columns come from the row with the highest ``line_id``, or the lowest
    if ``first_line_wins`` is set.
    """

    schema: TableSchema
    summed: tuple[str, ...] = ()
    first_line_wins: bool = False

    @property
    def base(self) -> TableSchema:
        return replace(self.schema, name=f"{self.schema.name}_base")

    @property
    def deltas(self) -> TableSchema:
        return replace(self.schema, name=f"{self.schema.name}_deltas")

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per natural key."""
        agg_func = F.min_by if self.first_line_wins else F.max_by
        aggregates = [
            (F.sum(name) if name in self.summed else agg_func(name, "line_id")).alias(
                name
            )
            for name in self.schema.columns
            if name not in self.schema.natural_key
        ]
        return self.schema.conform(
            df.groupBy(*self.schema.natural_key).agg(*aggregates)
        )

    def upsert(self, store: Store, updates_df: DataFrame) -> Table:
        """Write ``updates_df`` as a new delta and return the delta table for the caller to commit."""
        sorted_df = self.schema.conform(updates_df).sortWithinPartitions(
            *self.schema.natural_key
        )
        return store.appended(store.write(self.deltas.name, sorted_df))

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given ``keys``."""
        df = store.read(self.base).union(store.read(self.deltas))
        df = df if keys is None else self._matching(df, keys)
        return self.combined(df) if self.pending_deltas(store) else df

    def pending_deltas(self, store: Store) -> int:
        """Return the number of deltas appended since the last compaction."""
        return len(store.table(self.deltas).paths)

    def stored_rows(self, store: Store) -> int:
        """Count the rows in the base and delta tables using their Parquet footers."""
        table = store.table(self.base).plus(store.table(self.deltas))
        return store.read(table).count() if table.paths else 0

    def fold(self, store: Store) -> list[Table]:
        """Merge the deltas into the affected base files. Return the new base and empty delta table to commit."""
        if not self.pending_deltas(store):
            return []
        deltas_df = store.read(self.deltas)
        affected, unaffected = store.split(
            store.table(self.base), lambda df: self._matching(df, deltas_df)
        )
        merged_df = self.combined(store.read(affected).union(deltas_df)).orderBy(
            *self.schema.natural_key
        )
        return [
            unaffected.plus(store.write(self.base.name, merged_df)),
            Table(self.deltas.name, self.schema.ddl),
        ]

    def _matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        key_columns = self.schema.natural_key
        aliased_keys_df = keys.selectExpr(
            *(f"{name} as _{name}" for name in key_columns)
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_columns
        ]
        return filter_to_incoming_dates(df, keys, key_columns[0]).join(
            aliased_keys_df, join_conditions, "left_semi"
        )


LATEST_BARS = LiveTable(
    TableSchema(
        "latest_bars",
        {
            "symbol": "string",
            "bar_date": "date",
            "line_id": "bigint",
            "close_price": PRICE_TYPE,
            "volume": "bigint",
            "times_seen": "bigint",
        },
        natural_key=("bar_date", "symbol"),
    ),
    summed=("times_seen",),
)

# The latest line per symbol and date, stored so that a correction can retract its contribution to the sector sums.
SECTOR_BARS = LiveTable(
    TableSchema(
        "live_sector_bars",
        {
            "symbol": "string",
            "date_key": "int",
            "line_id": "bigint",
            "sector_name": "string",
            "volume": "bigint",
            "daily_return_pct": PERCENT_TYPE,
        },
        natural_key=("date_key", "symbol"),
    )
)

_SECTOR_SUMS = {
    "num_stocks": "bigint",
    "total_volume": "decimal(28,0)",
    "return_count": "bigint",
    "return_sum": "decimal(22,4)",
    "positive_stocks": "bigint",
    "negative_stocks": "bigint",
}
SECTOR_SUMS = LiveTable(
    TableSchema(
        "live_sector_sums",
        {"full_date": "date", "sector_name": "string", **_SECTOR_SUMS},
        natural_key=("full_date", "sector_name"),
    ),
    summed=tuple(_SECTOR_SUMS),
)

VOLUME_ALERTS = LiveTable(
    TableSchema(
        "volume_alerts",
        {
            "symbol": "string",
            "bar_date": "date",
            "line_id": "bigint",
            "volume": "bigint",
            "company_name": "string",
        },
        natural_key=("bar_date", "symbol"),
    ),
    first_line_wins=True,
)

_COUNTER_COLUMNS = (
    "total_rows",
    "bad_prices",
    "bad_hl",
    "nulls",
    "null_returns",
    "bad_dates",
    "late_rows",
)
QUALITY_COUNTERS = LiveTable(
    TableSchema(
        "quality_counters",
        {"landing_date": "date", **dict.fromkeys(_COUNTER_COLUMNS, "bigint")},
        natural_key=("landing_date",),
    ),
    summed=_COUNTER_COLUMNS,
)

LIVE_TABLES = (LATEST_BARS, SECTOR_BARS, SECTOR_SUMS, VOLUME_ALERTS, QUALITY_COUNTERS)


def compact_deltas(store: Store) -> list[DeltaCompactionReport]:
    """Compact each live table's deltas into its base table, leaving one row per key.

    All tables are updated in a single commit, and readers see the same rows before and after it. Streaming progress
    is unchanged, so the streams resume where they left off. Nothing is written if there are no deltas.
    """

    def compact_table(
        live_table: LiveTable,
    ) -> tuple[list[Table], DeltaCompactionReport]:
        delta_count = live_table.pending_deltas(store)
        row_count = live_table.stored_rows(store)
        tables = live_table.fold(store)
        return tables, DeltaCompactionReport(
            live_table.schema.name,
            delta_count,
            row_count,
            0,
            store.read(tables[0]).count() if tables else row_count,
        )

    written, reports = zip(
        *run_concurrently(
            store.spark,
            *(partial(compact_table, live_table) for live_table in LIVE_TABLES),
        )
    )
    if any(written):
        store.commit(*(table for tables in written for table in tables))
        log.info("folded live tables: %s", reports)
    return list(reports)


def sector_daily(store: Store) -> DataFrame:
    """Return the current daily metrics for each sector, for weekdays only."""
    return (
        SECTOR_SUMS.read(store)
        .filter("num_stocks > 0")
        .selectExpr(
            "full_date",
            "sector_name",
            "num_stocks",
            "total_volume",
            f"{exact.mean('return_sum * 10000', 'return_count', 4, exponent=-4)} as avg_daily_return_pct",
            "positive_stocks",
            "negative_stocks",
        )
    )


# Views over the live tables that are exposed to SQL users.
VIEWS: Mapping[str, Callable[[Store], DataFrame]] = {
    **{
        live_table.schema.name: live_table.read
        for live_table in (LATEST_BARS, VOLUME_ALERTS, QUALITY_COUNTERS)
    },
    "live_sector_daily": sector_daily,
}

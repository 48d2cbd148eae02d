"""Key lookups on the stored facts and summaries. Names are resolved to keys first to allow predicate pushdown."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import schemas
from closebell.functions import dates
from closebell.operators.layout import PARTITION_COLUMN
from closebell.operators.skew import join_lookup
from closebell.operators.upkeep import filter_facts_by_date_range
from closebell.reports import measures as m
from closebell.reports import summaries
from closebell.reports.star import (
    ALL_STOCK_VERSIONS,
    filter_facts_by_member,
    with_date_parts,
)
from closebell.sources.warehouse import Warehouse


def find_facts_by_keys(
    wh: Warehouse,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
    **keys: int,
) -> DataFrame:
    """Return the facts in a date range that match the given keys, such as ``stock_key=7``."""
    facts_df = filter_facts_by_date_range(wh.facts, first, last)
    for key, value in keys.items():
        facts_df = facts_df.filter(F.col(key) == value)
    return facts_df.drop(PARTITION_COLUMN)


def price_history(
    wh: Warehouse,
    symbol: str,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
) -> DataFrame:
    """Return a symbol's facts in a date range, including all versions and duplicates, sorted by date and load order."""
    facts_df = filter_facts_by_member(
        wh, find_facts_by_keys(wh, first, last), schemas.STOCKS, symbol
    )
    output_cols = [
        F.lit(symbol).alias("symbol"),
        dates.date_key_to_date().alias("full_date"),
        "stock_key",
        *schemas.MEASURES,
    ]
    return facts_df.orderBy("date_key", "price_key").select("price_key", *output_cols)


def find_high_volume_facts(
    wh: Warehouse,
    threshold: int,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
) -> DataFrame:
    """Return the facts in a date range whose volume exceeds ``threshold`` shares."""
    return find_facts_by_keys(wh, first, last).filter(F.col("volume") > threshold)


def with_symbol_and_date(wh: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Add ``full_date`` and ``symbol`` to facts. The symbol is null if no stock version matches."""
    joined_df = join_lookup(
        facts_df,
        ALL_STOCK_VERSIONS.rows(wh),
        [ALL_STOCK_VERSIONS.key],
        "left",
        row_id="price_key",
    )
    return joined_df.withColumn("full_date", dates.date_key_to_date())


def monthly_segment_summary(
    wh: Warehouse,
    sector: str | None = None,
    tier: str | None = None,
    country: str | None = None,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
) -> DataFrame:
    """Aggregate fact count, stock version count, volume and mean return by month.

    Facts can be filtered by any combination of sector name, tier name and country code.
    """
    facts_df = find_facts_by_keys(wh, first, last)
    for dimension, member in (
        (schemas.SECTORS, sector),
        (schemas.TIERS, tier),
        (schemas.COUNTRIES, country),
    ):
        facts_df = (
            facts_df
            if member is None
            else filter_facts_by_member(wh, facts_df, dimension, member)
        )
    measures = m.Measures(
        row_count=m.rows(),
        stock_count=m.Measure("count(*)"),
        total_volume=m.total(m.VOLUME, 0),
        avg_daily_return_pct=m.mean(m.RETURN, 4),
    )
    per_stock_df = measures.partial(
        with_date_parts(facts_df), "year", "month", "stock_key"
    )
    return per_stock_df.groupBy("year", "month").agg(*measures.final)


@dataclass(frozen=True)
class StoredSummary:
    """A summary table's name, the SQL expression for its period start date, and its dimension member column."""

    table: str
    period_start: str
    member: str

    def rows(self, wh: Warehouse, **filters: object) -> DataFrame:
        """Return the stored rows that match the equality filters, with ``period_start`` and ``member`` added."""
        df = wh.table(self.table)
        for column, value in filters.items():
            df = df.filter(F.col(column) == value)
        return df.selectExpr(
            "*", f"{self.period_start} as period_start", f"{self.member} as member"
        )


DAILY = StoredSummary(summaries.SECTOR_DAILY, "full_date", "sector_name")
MONTHLY = StoredSummary(summaries.STOCK_MONTHLY, "make_date(year, month, 1)", "symbol")
QUARTERLY = StoredSummary(
    summaries.TIER_QUARTERLY, "make_date(year, 3 * quarter - 2, 1)", "market_cap_tier"
)

"""Star schema helpers for joining facts to dimensions in reports."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators.skew import (
    get_first_per_key,
    can_broadcast,
    join_codes,
    join_lookup,
)
from closebell.operators.upkeep import filter_facts_by_date_range
from closebell.reports import measures as m
from closebell.reports.measures import Measure, Measures
from closebell.schemas import FACTS, LOOKUP_KEYS, STOCK_KEYS, TableSchema
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Warehouse

MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its join key in the fact table, and the label columns to select from it."""

    key: str
    table: Callable[[Warehouse], DataFrame]
    labels: tuple[str, ...]

    @property
    def grows(self) -> bool:
        """Whether the dimension grows with the fact table, rather than being a small lookup table."""
        return self.key not in LOOKUP_KEYS

    def only(self, *labels: str) -> "Dimension":
        """Return a copy with only the given label columns, so that more rows fit within the broadcast limit."""
        return replace(self, labels=labels)

    def rows(self, wh: Warehouse) -> DataFrame:
        return self.table(wh).selectExpr(self.key, *self.labels)


# Only current versions match: facts referencing an expired version are excluded until they are reloaded or re-keyed.
STOCK = Dimension("stock_key", lambda wh: wh.current_stocks, ("symbol", "company_name"))
ALL_STOCK_VERSIONS = Dimension("stock_key", lambda wh: wh.stocks, ("symbol",))
SECTOR = Dimension("sector_key", lambda wh: wh.sectors, ("sector_name",))
EXCHANGE = Dimension(
    "exchange_key",
    lambda wh: wh.exchanges,
    ("exchange_code", "exchange_name", "country"),
)
COUNTRY = Dimension(
    "country_key", lambda wh: wh.countries, ("country_name", "region", "market_type")
)
TIER = Dimension(
    "cap_tier_key",
    lambda wh: wh.tiers,
    ("tier_name as market_cap_tier", "min_market_cap", "max_market_cap"),
)


def with_date_parts(facts: DataFrame) -> DataFrame:
    """Add ``full_date``, ``year``, ``quarter`` and ``month`` columns derived from ``date_key``."""
    return facts.withColumns(
        {
            "full_date": dates.date_key_to_date(),
            "year": F.expr(dates.YEAR),
            "quarter": F.expr(f"int(({dates.MONTH} + 2) div 3)"),
            "month": F.expr(dates.MONTH),
        }
    )


def each_day(months: DataFrame, bits: str) -> DataFrame:
    """Explode each month into one row per ``day`` set in the bitmask column ``bits``; see ``measures.day_bits``."""
    days = ", ".join(map(str, range(1, 32)))
    return months.selectExpr("*", f"explode(array({days})) as day").filter(
        f"getbit({bits}, day) = 1"
    )


def get_dated_facts(
    wh: Warehouse,
    first_year: int = dates.CALENDAR_START.year,
    last_year: int = dates.CALENDAR_END.year,
    weekdays: bool = False,
) -> DataFrame:
    """Return facts with a valid date in the given years, optionally weekdays only, with date parts added."""
    facts = with_date_parts(
        filter_facts_by_date_range(wh.facts, *dates.year_span(first_year, last_year))
    )
    return facts.filter(dates.is_weekday("full_date")) if weekdays else facts


def join_dimensions(wh: Warehouse, df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Inner-join dimensions to a DataFrame that is already aggregated to a few rows per stock."""
    for dimension in dimensions:
        dimension_df = dimension.rows(wh)
        df = (
            df.join(dimension_df, dimension.key)
            if dimension.grows
            else join_codes(df, dimension_df, dimension.key)
        )
    return df


def join_facts_to_dimensions(
    wh: Warehouse, facts: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Inner-join row-level facts to dimensions, for reports that can't pre-aggregate them."""
    for dimension in dimensions:
        if dimension.grows:
            facts = join_lookup(
                facts, dimension.rows(wh), [dimension.key], row_id="price_key"
            )
        else:
            facts = join_dimensions(wh, facts, dimension)
    return facts


def star(
    wh: Warehouse,
    facts: DataFrame,
    measures: Measures,
    *dimensions: Dimension,
    by: Sequence[str] = (),
) -> DataFrame:
    """Partially aggregate ``measures`` by the dimension keys and ``by``, then join the dimension labels."""
    return join_dimensions(
        wh,
        measures.partial(facts, *(dimension.key for dimension in dimensions), *by),
        *dimensions,
    )


def preaggregate_by_quarter(
    wh: Warehouse, required_measures: Iterable[Measure]
) -> Warehouse:
    """Return a warehouse whose facts are partially aggregated, in one scan, by quarter and dimension keys.

    Reports can run on it without rescanning the facts, provided that they use only ``required_measures`` and no grain
    finer than a quarter. Each row's ``date_key`` is the first day of its quarter.
    """
    quarter_start = F.expr(
        f"{dates.YEAR} * 10000 + int(({dates.MONTH} - 1) div 3) * 300 + 101"
    )
    quarter_key = (
        F.when(dates.is_date_key_in_range(), quarter_start)
        .otherwise(0)
        .alias("quarter")
    )
    partials = Measures(
        needed=m.derive_measure("", m.rows(), *required_measures)
    ).partial(wh.facts, *STOCK_KEYS, quarter_key)
    quarterly_facts = materialize(partials.withColumnRenamed("quarter", "date_key"))
    return Warehouse(
        wh.names, lambda name: quarterly_facts if name == FACTS.name else wh.table(name)
    )


def filter_facts_by_member(
    wh: Warehouse, facts: DataFrame, dimension: TableSchema, member: str
) -> DataFrame:
    """Return facts referencing any ``dimension`` row whose natural key (name, code or symbol) equals ``member``.

    A member usually has few surrogate keys, so they are collected into an IN filter that is pushed down to the scan.
    Above ``MAX_LISTED_KEYS``, a semi join is used instead.
    """
    keys_df = (
        wh.table(dimension.name)
        .filter(F.col(dimension.natural_key[0]) == member)
        .select(dimension.key)
    )
    collected_keys = [key for (key,) in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(collected_keys) > MAX_LISTED_KEYS:
        return join_lookup(
            facts, keys_df, [dimension.key], "left_semi", row_id="price_key"
        )
    return facts.filter(F.col(dimension.key).isin(collected_keys))


def filter_current_facts(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Return facts of current stock versions, for reports that need no labels and can't pre-aggregate by stock.

    If the current keys are too large to broadcast, anti-join on the non-current keys in the facts instead. These are
    often few, as they are after every reload. The facts are shuffled only if neither key set can be broadcast.
    """
    current_keys = STOCK.only().rows(wh)
    if can_broadcast(current_keys):
        return facts.join(F.broadcast(current_keys), STOCK.key, "left_semi")
    non_current_keys = materialize(
        facts.select(STOCK.key).distinct().join(current_keys, STOCK.key, "left_anti")
    )
    return (
        facts
        if non_current_keys.isEmpty()
        else join_lookup(
            facts, non_current_keys, [STOCK.key], "left_anti", row_id="price_key"
        )
    )


def get_symbol_bars(wh: Warehouse, *columns: str) -> DataFrame:
    """Return each symbol's price series across all its versions, deduplicated to the first-loaded fact per day.

    With at most one bar per symbol and calendar day, window partitions by symbol stay small regardless of data skew.
    """
    facts = join_facts_to_dimensions(
        wh, filter_facts_by_date_range(wh.facts), ALL_STOCK_VERSIONS
    ).select("symbol", "date_key", "price_key", *columns)
    return with_date_parts(
        get_first_per_key(facts, ["symbol", "date_key"], "price_key")
    )

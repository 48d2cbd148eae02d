"""Selective lookups by symbol, segment, period and volume that scan only a small part of the stored tables."""

import calendar
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.plans.maintenance import lay_out_facts
from closebell.plans.summaries import refresh_all_summaries
from closebell.reports import lookups
from closebell.reports.lookups import DAILY, MONTHLY, QUARTERLY
from closebell.reports.studies import SPIKE_VOLUME
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse


def price_history(
    spark: SparkSession,
    folder: str,
    symbol: str = "ZENTRAQ",
    first: date = date(2024, 1, 1),
    last: date = date(2026, 3, 25),
) -> DataFrame:
    """Return a symbol's stored bars within a date range, across all its dimension versions."""
    return lookups.price_history(Warehouse.open(spark, folder), symbol, first, last)


def segment_lookups(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    sector: str = "Lending & Cover",
    tier: str = "Mid-cap",
    country: str = "JPN",
    sector_period: tuple[str, date, date] = (
        "Technology",
        date(2025, 1, 1),
        date(2025, 3, 31),
    ),
) -> DataFrame:
    """Optimize the fact table layout, then return monthly metrics by sector, tier, country, and sector plus date range."""
    store = Store.working_copy(spark, folder, target)
    lay_out_facts(store)
    wh, (period_sector, start_date, end_date) = Warehouse.of(store), sector_period
    return _union_lookups(
        {
            "sector": lookups.monthly_segment_summary(wh, sector=sector),
            "tier": lookups.monthly_segment_summary(wh, tier=tier),
            "country": lookups.monthly_segment_summary(wh, country=country),
            "sector_period": lookups.monthly_segment_summary(
                wh, sector=period_sector, first=start_date, last=end_date
            ),
        }
    )


def date_volume_lookups(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    day: date = date(2025, 3, 14),
    month: tuple[int, int] = (2025, 3),
    volume_above: int = SPIKE_VOLUME,
) -> DataFrame:
    """Optimize the fact table layout, then look up all stocks' bars by day, by month and by volume threshold."""
    store = Store.working_copy(spark, folder, target)
    lay_out_facts(store)
    wh = Warehouse.of(store)
    lookup_results = {
        "day": lookups.find_facts_by_keys(wh, day, day),
        "month": lookups.find_facts_by_keys(
            wh, date(*month, 1), date(*month, calendar.monthrange(*month)[1])
        ),
        "heavy_volume": lookups.find_high_volume_facts(wh, volume_above),
    }
    return lookups.with_symbol_and_date(wh, _union_lookups(lookup_results)).select(
        "lookup",
        "price_key",
        "full_date",
        "stock_key",
        "symbol",
        "close_price",
        "volume",
        "daily_return_pct",
    )


def summary_lookups(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = 2025,
    month: int = 3,
    symbol: str = "ZENTRAQ",
    sector: str = "Technology",
    tier: str = "Mega-cap",
) -> DataFrame:
    """Refresh the three summaries, then look up their mean returns using filters typical of BI tools."""
    store = Store.working_copy(spark, folder, target)
    refresh_all_summaries(store)
    wh = Warehouse.of(store)
    lookup_results = {
        "daily_period": DAILY.rows(wh, year=year, month=month),
        "daily_sector": DAILY.rows(wh, sector_name=sector),
        "monthly_period": MONTHLY.rows(wh, year=year, month=month),
        "monthly_symbol": MONTHLY.rows(wh, symbol=symbol),
        "monthly_sector": MONTHLY.rows(wh, sector_name=sector),
        "quarterly_period": QUARTERLY.rows(wh, year=year, quarter=(month + 2) // 3),
        "quarterly_tier": QUARTERLY.rows(wh, market_cap_tier=tier),
    }
    output_columns = ["period_start", "member", "avg_daily_return_pct"]
    return _union_lookups(
        {name: df.select(output_columns) for name, df in lookup_results.items()}
    )


def _union_lookups(lookup_results: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("lookup"), "*")
            for name, df in lookup_results.items()
        ),
    )

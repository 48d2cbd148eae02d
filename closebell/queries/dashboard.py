"""Entry points for the individual dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.queries import DEFAULT_AS_OF
from closebell.reports import dashboard
from closebell.reports.dashboard import Year
from closebell.sources.warehouse import Warehouse


def dashboard_kpis(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the KPIs: row and symbol counts, years covered, mean return and price, and the top-performing stock."""
    return dashboard.kpis(Warehouse.open(spark, folder), as_of)


def price_trend(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the market-wide mean close per month over the last three years."""
    return dashboard.price_trend(Warehouse.open(spark, folder), as_of)


def top_stocks_by_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten current stock versions by percentage change in close price."""
    return dashboard.top_stocks(Warehouse.open(spark, folder))


def top_stocks_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten symbols by trading volume."""
    return dashboard.top_volume_stocks(Warehouse.open(spark, folder))


def sector_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean return and volatility per sector."""
    return dashboard.sector_risk_return(Warehouse.open(spark, folder))


def sector_return(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sectors by mean daily return."""
    return dashboard.sector_return(Warehouse.open(spark, folder))


def sector_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sectors by the volatility of their daily returns."""
    return dashboard.sector_volatility(Warehouse.open(spark, folder))


def exchange_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock count, return, volatility and volume per exchange."""
    return dashboard.exchange_breakdown(Warehouse.open(spark, folder))


def cap_tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock count, return, volatility and volume per market cap tier."""
    return dashboard.cap_tier_breakdown(Warehouse.open(spark, folder))


def price_trend_filtered(
    spark: SparkSession,
    folder: str,
    start: Year = 2022,
    end: Year = 2024,
    sector: str | None = "Technology",
) -> DataFrame:
    """Compute the mean close per month for a range of years and one sector, or all sectors if ``sector`` is None."""
    return dashboard.price_trend_filtered(
        Warehouse.open(spark, folder), start, end, sector
    )

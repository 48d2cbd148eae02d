"""Entry points for the analytical reports and summaries, using their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from closebell.reports import analytics, summaries
from closebell.sources.warehouse import Warehouse


def top_total_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stocks by price return over their full history."""
    return analytics.top_total_return(Warehouse.open(spark, folder))


def sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return, volatility, best and worst daily return, and volume per sector."""
    return analytics.sector_performance(Warehouse.open(spark, folder))


def monthly_sector_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trading volume by sector and month since 2023."""
    return analytics.monthly_sector_volume(Warehouse.open(spark, folder))


def most_volatile_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen stocks with the widest daily range relative to their price."""
    return analytics.most_volatile_stocks(Warehouse.open(spark, folder))


def sector_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-over-year change in each sector's mean price."""
    return analytics.sector_year_over_year(Warehouse.open(spark, folder))


def top_volume_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten stock-days with the highest trading volume."""
    return analytics.top_volume_days(Warehouse.open(spark, folder))


def tier_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return, volatility and a Sharpe ratio proxy per market cap tier."""
    return analytics.tier_risk_return(Warehouse.open(spark, folder))


def quarterly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate market-wide performance by quarter since 2024."""
    return analytics.quarterly_performance(Warehouse.open(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30- and 90-bar moving averages of the close for every technology stock since 2024."""
    return analytics.moving_averages(Warehouse.open(spark, folder))


def country_exchange_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock counts and trading metrics per home country and exchange."""
    return analytics.country_exchange_profile(Warehouse.open(spark, folder))


def sector_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up trading metrics by sector and year, with subtotals."""
    return analytics.sector_year_rollup(Warehouse.open(spark, folder))


def sector_year_region_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return, volatility and volume for all combinations of sector, year and region."""
    return analytics.sector_year_region_cube(Warehouse.open(spark, folder))


def sector_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize prices, volume, return and market breadth per sector and day."""
    return summaries.sector_daily_summary(Warehouse.open(spark, folder))


def stock_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's monthly OHLC bar and performance metrics."""
    return summaries.stock_monthly_summary(Warehouse.open(spark, folder))


def stock_month_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Drill the monthly summary down to daily grain, with the month's open and close on each row."""
    return summaries.stock_month_drilldown(Warehouse.open(spark, folder))


def tier_quarterly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize return, volatility, volume and win rate per market cap tier and quarter."""
    return summaries.tier_quarterly_summary(Warehouse.open(spark, folder))

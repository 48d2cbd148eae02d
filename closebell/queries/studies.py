"""Entry points that run the market studies, approximate aggregations and models with default parameters."""

import logging

from pyspark.sql import DataFrame, SparkSession

from closebell.plans.summaries import refresh_symbol_sketches
from closebell.reports import models, sketches, studies
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def point_in_time_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Join each bar to the stock dimension version in effect on its date."""
    return studies.point_in_time_bars(Warehouse.open(spark, folder))


def sector_performance_as_was(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly sector metrics using each company's point-in-time sector."""
    return studies.sector_performance_as_was(Warehouse.open(spark, folder))


def tier_transition_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the returns of companies that changed market cap tier with those that did not."""
    return studies.tier_transition_returns(Warehouse.open(spark, folder))


def sector_volume_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sector's share of monthly volume and its month-over-month volume change."""
    return studies.sector_volume_momentum(Warehouse.open(spark, folder))


def volume_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all symbols by total volume to measure trading concentration."""
    return studies.volume_concentration(Warehouse.open(spark, folder))


def quarter_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure quarterly seasonality in volume and volatility for each sector."""
    return studies.quarter_seasonality(Warehouse.open(spark, folder))


def drawdown_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's maximum drawdown and whether it recovered within 18 months."""
    return studies.drawdown_recovery(Warehouse.open(spark, folder))


def volume_spike_market_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars with volume above 500 million shares, with market returns on the previous, same and next day."""
    return studies.volume_spike_market_moves(Warehouse.open(spark, folder))


def adjusted_total_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stock's price return with its return adjusted for splits and dividends."""
    return studies.adjusted_total_return(Warehouse.open(spark, folder))


def sector_holding_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rolling three-year compounded growth of each equal-weight sector portfolio with the market."""
    return studies.sector_holding_returns(Warehouse.open(spark, folder))


def likely_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely stock splits and return their dates and split ratios."""
    return studies.likely_splits(Warehouse.open(spark, folder))


def risk_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stocks into five clusters by risk and return."""
    return models.risk_return_clusters(Warehouse.open(spark, folder))


def market_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each stock's daily return on the market return to estimate alpha and beta."""
    return models.market_sensitivity(Warehouse.open(spark, folder))


def size_liquidity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model risk-adjusted return as a function of company size and liquidity."""
    return models.size_liquidity_model(Warehouse.open(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail quantiles of daily returns per sector and year."""
    return sketches.return_quantiles(Warehouse.open(spark, folder))


def approx_active_stocks(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Store sketches of traded symbols per sector and month, then estimate distinct counts at every coarser grain."""
    return sketches.active_stocks(
        refresh_symbol_sketches(Store.working_copy(spark, folder, target))
    )


def next_swing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted price swings from 2025 on, training on earlier bars and logging the error metrics."""
    forecast = models.forecast_swings(Warehouse.open(spark, folder))
    log.info(
        "swing forecast: %s, with weights %s",
        forecast.errors().first().asDict(),
        forecast.weights,
    )
    return forecast.predictions

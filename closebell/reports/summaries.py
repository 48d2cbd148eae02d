"""The three summary tables materialized for BI tools. All cover weekday facts of current stock versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions import dates, exact
from closebell.functions.tiers import UNKNOWN_TIER
from closebell.operators.skew import join_lookup
from closebell.reports import measures as m
from closebell.reports.measures import (
    BILLIONS,
    CLOSE,
    HIGH,
    LOW,
    MILLIONS,
    OPEN,
    RETURN,
    SPREAD,
    VOLUME,
    Measures,
)
from closebell.reports.star import (
    COUNTRY,
    EXCHANGE,
    SECTOR,
    STOCK,
    TIER,
    filter_current_facts,
    get_dated_facts,
    each_day,
    join_facts_to_dimensions,
    star,
    with_date_parts,
)
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Warehouse

_SYMBOL_MONTH = ("symbol", "year", "month")
_STOCK_DIMENSIONS = (STOCK, SECTOR, TIER, COUNTRY, EXCHANGE)
_STOCK_LABELS = (
    "symbol",
    "company_name",
    "sector_name",
    "market_cap_tier",
    "country_name",
    "exchange_code",
)
_STOCK_MEASURES = Measures(
    trading_days=m.rows(),
    month_open=m.earliest(OPEN),
    month_high=m.rounded_max(HIGH),
    month_low=m.rounded_min(LOW),
    month_close=m.latest(CLOSE),
    total_volume_millions=m.total(VOLUME, 2, MILLIONS),
    avg_daily_volume_millions=m.mean(VOLUME, 2, MILLIONS),
    avg_daily_return_pct=m.mean(RETURN, 4),
    total_monthly_return_pct=m.total(RETURN, 4, precision=18),
    monthly_volatility=m.volatility(),
    avg_daily_spread=m.mean(SPREAD, 2),
    positive_days=m.rising(),
    negative_days=m.falling(),
)


def sector_daily_summary(wh: Warehouse) -> DataFrame:
    """Aggregate mean prices, volume, return, volatility and advancing/declining stock counts per day and sector.

    A plain distinct count of symbols would shuffle about one row per fact. Instead, one scan emits each fact twice:
    once with its values for the daily aggregates, and once without them for its stock's monthly trading-day bitmask.
    """
    daily_measures = dict(
        avg_open=m.mean(OPEN, 2),
        avg_close=m.mean(CLOSE, 2),
        avg_high=m.mean(HIGH, 2),
        avg_low=m.mean(LOW, 2),
        total_volume_millions=m.total(VOLUME, 2, MILLIONS),
        avg_daily_return_pct=m.mean(RETURN, 4),
        return_volatility=m.volatility(),
        avg_spread=m.mean(SPREAD, 2),
        positive_stocks=m.rising(),
        negative_stocks=m.falling(),
        best_return_pct=m.rounded_max(RETURN),
        worst_return_pct=m.rounded_min(RETURN),
    )
    stacked_facts = filter_current_facts(
        wh, get_dated_facts(wh, weekdays=True)
    ).selectExpr("*", "stack(2, true, false) as for_day")
    masked_facts = stacked_facts.withColumns(
        {
            "stock_key": F.expr("if(for_day, null, stock_key)"),
            "day_key": F.expr("if(for_day, date_key, null)"),
            **{
                name: F.expr(f"if(for_day, {name}, null)")
                for name in (OPEN, CLOSE, HIGH, LOW, VOLUME, RETURN, SPREAD)
            },
        }
    )
    measures = Measures(days=m.day_bits(), **daily_measures)
    partials = star(
        wh, masked_facts, measures, SECTOR, by=["year", "month", "day_key", "stock_key"]
    )
    partials_with_symbol = partials.join(
        STOCK.only("symbol").rows(wh), "stock_key", "left"
    )
    sector_days = (
        each_day(
            measures.partial(
                partials_with_symbol,
                "sector_name",
                "year",
                "month",
                "day_key",
                "symbol",
            ),
            "_day_bits",
        )
        .groupBy(F.expr("year * 10000 + month * 100 + day as date_key"), "sector_name")
        .agg(F.count("symbol").alias("num_stocks"), *Measures(**daily_measures).final)
    )
    return with_date_parts(sector_days).select(
        "full_date",
        "year",
        "month",
        dates.month_name("full_date").alias("month_name"),
        "quarter",
        dates.fiscal_quarter("full_date").alias("fiscal_quarter"),
        dates.day_name("full_date").alias("day_name"),
        F.lit(False).alias("is_weekend"),
        "sector_name",
        "num_stocks",
        *daily_measures,
    )


def stock_monthly_summary(wh: Warehouse) -> DataFrame:
    """Return each stock's monthly bar and performance. The monthly return is the simple sum of daily returns.

    A stock whose labels change within a month has one row per label combination, all with the same open and close.
    """
    symbol_month_window = Window.partitionBy(*_SYMBOL_MONTH)
    return _format_stock_months(
        star(
            wh,
            get_dated_facts(wh, weekdays=True),
            _STOCK_MEASURES,
            *_STOCK_DIMENSIONS,
            by=["year", "month"],
        )
        .repartition(*_SYMBOL_MONTH)
        .groupBy("year", "month", *_STOCK_LABELS)
        .agg(*_STOCK_MEASURES.final)
        .withColumn("month_open", F.min("month_open").over(symbol_month_window))
        .withColumn("month_close", F.max("month_close").over(symbol_month_window))
    )


def stock_month_drilldown(wh: Warehouse) -> DataFrame:
    """Break down the monthly summary by date, open and close. Only ``month_open`` and ``month_close`` stay monthly."""
    facts = join_facts_to_dimensions(
        wh, get_dated_facts(wh, weekdays=True), *_STOCK_DIMENSIONS
    )
    stock_days = _STOCK_MEASURES.by(
        facts, "full_date", OPEN, CLOSE, "year", "month", *_STOCK_LABELS
    )
    monthly_open_close = materialize(
        Measures(month_open=m.earliest(OPEN), month_close=m.latest(CLOSE)).by(
            facts, *_SYMBOL_MONTH
        )
    )
    joined = join_lookup(
        stock_days.drop("month_open", "month_close"),
        monthly_open_close,
        _SYMBOL_MONTH,
        row_id=f"{OPEN}, {CLOSE}",
    )
    return _format_stock_months(joined, "full_date")


def tier_quarterly_summary(wh: Warehouse) -> DataFrame:
    """Aggregate return, risk, volume and win rate per quarter and known tier. The cumulative return is a simple sum."""
    measures = Measures(
        num_stocks=m.distinct("symbol"),
        total_records=m.rows(),
        avg_daily_return_pct=m.mean(RETURN, 4),
        cumulative_return_pct=m.total(RETURN, 2, precision=18),
        return_volatility=m.volatility(),
        sharpe_ratio_proxy=m.sharpe_proxy(),
        avg_daily_vol_millions=m.mean(VOLUME, 2, MILLIONS),
        total_vol_billions=m.total(VOLUME, 2, BILLIONS),
        avg_close_price=m.mean(CLOSE, 2),
        avg_daily_spread=m.mean(SPREAD, 2),
        winning_days=m.rising(),
        losing_days=m.falling(),
        win_rate_pct=m.positive_return_pct(),
    )
    tier_columns = ("market_cap_tier", "min_market_cap", "max_market_cap")
    return (
        star(
            wh,
            get_dated_facts(wh, weekdays=True),
            measures,
            STOCK,
            TIER,
            by=["year", "quarter"],
        )
        .filter(F.col("market_cap_tier") != UNKNOWN_TIER)
        .groupBy("year", "quarter", *tier_columns)
        .agg(*measures.final)
        .selectExpr(
            "year",
            "quarter",
            "concat('Q', quarter) as fiscal_quarter",
            *tier_columns,
            *measures.names,
        )
    )


def _format_stock_months(df: DataFrame, *leading_columns: str) -> DataFrame:
    rounded_prices = {
        name: F.expr(exact.round_to_scale(f"{name}.value", 2))
        for name in ("month_open", "month_close")
    }
    return df.withColumns(rounded_prices).select(
        *leading_columns,
        "year",
        "month",
        dates.month_name(dates.month_start()).alias("month_name"),
        dates.fiscal_quarter(dates.month_start()).alias("fiscal_quarter"),
        *_STOCK_LABELS,
        *_STOCK_MEASURES.names,
    )


# Summary table names that BI tools depend on.
SECTOR_DAILY = "mv_sector_performance_daily"
STOCK_MONTHLY = "mv_stock_monthly_summary"
TIER_QUARTERLY = "mv_market_cap_tier_quarterly"
SUMMARIES = {
    SECTOR_DAILY: sector_daily_summary,
    STOCK_MONTHLY: stock_monthly_summary,
    TIER_QUARTERLY: tier_quarterly_summary,
}
# Sorting on write lets filters on period, sector, symbol or tier skip most row groups of a large summary.
SUMMARY_SORT_COLUMNS = {
    SECTOR_DAILY: ("year", "sector_name", "full_date"),
    STOCK_MONTHLY: ("year", "sector_name", "symbol", "month"),
    TIER_QUARTERLY: ("year", "market_cap_tier", "quarter"),
}

"""Datasets for the dashboard.

Unlike the analytical reports, datasets that don't list individual stocks also include the facts of expired and
unknown stock versions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators.upkeep import filter_facts_by_date_range
from closebell.reports import measures as m
from closebell.reports.measures import BILLIONS, CLOSE, RETURN, VOLUME, Measures
from closebell.reports.star import (
    EXCHANGE,
    SECTOR,
    STOCK,
    TIER,
    Dimension,
    get_dated_facts,
    filter_facts_by_member,
    join_dimensions,
    star,
    with_date_parts,
)
from closebell.schemas import SECTORS
from closebell.sources.warehouse import Warehouse

# Fallback year range for requests whose years are missing or can't be parsed.
DEFAULT_YEARS = (2021, 2026)

# Pre-aggregating these measures in one fact scan serves every dataset here except the two monthly trends.
QUARTERLY_MEASURES = (
    m.price_return(),
    m.volatility(),
    m.mean(CLOSE, 2),
    m.total(VOLUME, 0),
)

type Year = int | str | None


def kpis(wh: Warehouse, as_of: date) -> DataFrame:
    """Compute one row of KPIs in a single scan: counts, years covered, mean return and close, and the top stock."""
    mean_measures = {
        "avg_daily_return": m.mean(RETURN, 4),
        "avg_close_price": m.mean(CLOSE, 2),
    }
    return_measures = {"first": m.earliest(CLOSE), "total_return": m.price_return()}
    market_measures = Measures(total_rows=m.rows(), **mean_measures)
    year_col = F.when(dates.is_date_key_in_range(), F.expr(dates.YEAR)).alias(
        "first_year"
    )
    per_stock_df = (
        Measures(total_rows=m.rows(), **mean_measures, **return_measures)
        .partial(wh.facts, "stock_key", year_col)
        .withColumns(
            {
                partial_col: F.expr(f"if(first_year is null, null, {partial_col})")
                for partial_col in Measures(**mean_measures).parts
            }
        )
        .groupBy("stock_key")
        .agg(
            *Measures(**return_measures).final,
            F.min("first_year").alias("first_year"),
            *(
                F.sum(partial_col).alias(partial_col)
                for partial_col in market_measures.parts
            ),
        )
    )
    sort_key = "struct(total_return is not null, -total_return, symbol, stock_key, total_return)"
    return (
        per_stock_df.join(STOCK.only("symbol").rows(wh), "stock_key", "left")
        .agg(
            *market_measures.final,
            F.expr(f"coalesce(min(first_year), {DEFAULT_YEARS[0]}) as date_start_year"),
            F.expr(
                f"min({sort_key}) filter (where symbol is not null and first is not null) as best"
            ),
        )
        .withColumn(
            "total_symbols", wh.current_stocks.agg(F.count_distinct("symbol")).scalar()
        )
        .selectExpr(
            "total_rows",
            "total_symbols",
            "date_start_year",
            f"{as_of.year} as date_end_year",
            "avg_daily_return",
            "avg_close_price",
            "coalesce(best.symbol, 'N/A') as best_symbol",
            "if(best is null, 0, best.total_return) as best_return",
            f"{as_of.year} - date_start_year as year_span",
        )
    )


def price_trend(wh: Warehouse, as_of: date, years: int = 3) -> DataFrame:
    """Return the market-wide mean close per month for facts less than ``years`` years old."""
    start_date = dates.subtract_years(as_of, years) + date.resolution
    return _monthly_close(
        with_date_parts(filter_facts_by_date_range(wh.facts, start_date))
    )


def price_trend_filtered(
    wh: Warehouse,
    start: Year = DEFAULT_YEARS[0],
    end: Year = DEFAULT_YEARS[1],
    sector: str | None = None,
) -> DataFrame:
    """Return the mean close per month for a year range, optionally filtered by sector.

    The years may be raw strings from a request. If either can't be parsed, both fall back to their defaults.
    """
    try:
        years = int(start), int(end)
    except (TypeError, ValueError):
        years = DEFAULT_YEARS
    facts_df = get_dated_facts(wh, *years)
    return _monthly_close(
        filter_facts_by_member(wh, facts_df, SECTORS, sector) if sector else facts_df
    )


def top_stocks(wh: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` current stock versions by price return from first close to last close."""
    return _top_stocks_by_return(wh, wh.current_stocks.select("stock_key", "symbol"), k)


def top_volume_stocks(wh: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` symbols by total volume in billions of shares, ranked on the rounded display value."""
    measures = Measures(total_vol_billions=m.total(VOLUME, 2, BILLIONS))
    return (
        star(wh, wh.facts, measures, STOCK)
        .groupBy("symbol")
        .agg(*measures.final)
        .dropna()
        .orderBy(F.desc("total_vol_billions"), "symbol")
        .limit(k)
    )


def sector_risk_return(wh: Warehouse) -> DataFrame:
    """Return each sector's mean daily return and volatility, sorted by descending volatility."""
    return _aggregate_by_sector(wh).orderBy(
        F.desc_nulls_first("volatility"), "sector_name"
    )


def sector_return(wh: Warehouse) -> DataFrame:
    """Rank sectors by mean daily return, excluding those without return data."""
    sector_metrics_df = (
        _aggregate_by_sector(wh)
        .dropna(subset="avg_return")
        .select("sector_name", "avg_return")
    )
    return sector_metrics_df.orderBy(F.desc_nulls_first("avg_return"), "sector_name")


def sector_volatility(wh: Warehouse) -> DataFrame:
    """Rank sectors by volatility, excluding those without return data."""
    sector_metrics_df = (
        _aggregate_by_sector(wh)
        .dropna(subset="avg_return")
        .select("sector_name", "volatility")
    )
    return sector_metrics_df.orderBy(F.desc_nulls_first("volatility"), "sector_name")


def exchange_breakdown(wh: Warehouse) -> DataFrame:
    """Aggregate stock version count, return, volatility and volume by exchange, sorted by descending return."""
    return _aggregate_by_dimension(wh, EXCHANGE, *EXCHANGE.labels)


def cap_tier_breakdown(wh: Warehouse) -> DataFrame:
    """Aggregate the :func:`exchange_breakdown` measures by market cap tier, including the unknown tier."""
    return _aggregate_by_dimension(wh, TIER, "market_cap_tier").withColumnRenamed(
        "market_cap_tier", "tier_name"
    )


def sector_list(wh: Warehouse) -> DataFrame:
    """Return the options for the dashboard's sector filter."""
    return wh.sectors.select("sector_name").orderBy("sector_name")


def insight_top_stocks(
    wh: Warehouse, sector: str | None = None, k: int = 3
) -> DataFrame:
    """Return the top ``k`` stocks by return over their full history, optionally in one sector. No year filter applies."""
    return _top_stocks_by_return(
        wh, _get_stocks_with_sector(wh, sector).drop(TIER.key), k
    )


def insight_sector_ranking(
    wh: Warehouse, start: Year = None, end: Year = None, sector: str | None = None
) -> DataFrame:
    """Rank sectors by mean daily return, using each stock's current sector. The year filter requires both bounds."""
    measures = Measures(avg_return=m.mean(RETURN, 4))
    ranking_df = (
        _build_insight_partials(wh, measures, start, end, sector)
        .groupBy("sector")
        .agg(*measures.final)
    )
    return ranking_df.orderBy(F.desc_nulls_first("avg_return"), "sector")


def insight_tier_sharpe(
    wh: Warehouse,
    start: Year = None,
    end: Year = None,
    sector: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` market cap tiers by risk-adjusted return, filtered like :func:`insight_sector_ranking`."""
    measures = Measures(sharpe_proxy=m.sharpe_proxy())
    return (
        join_dimensions(
            wh, _build_insight_partials(wh, measures, start, end, sector), TIER
        )
        .groupBy(F.col("market_cap_tier").alias("tier_name"))
        .agg(*measures.final)
        .orderBy(F.desc_nulls_first("sharpe_proxy"), "tier_name")
        .limit(k)
    )


def insight_year_trend(
    wh: Warehouse, start: Year = None, end: Year = None, sector: str | None = None
) -> DataFrame:
    """Return each sector's mean daily return per year, filtered like :func:`insight_sector_ranking`."""
    measures = Measures(avg_return=m.mean(RETURN, 4))
    trend_df = (
        _build_insight_partials(wh, measures, start, end, sector)
        .groupBy("year", "sector")
        .agg(*measures.final)
    )
    return trend_df.orderBy("year", "sector")


def _monthly_close(facts_df: DataFrame) -> DataFrame:
    monthly_df = Measures(avg_close=m.mean(CLOSE, 2)).by(facts_df, "year", "month")
    return monthly_df.select(dates.month_label().alias("month"), "avg_close").orderBy(
        "month"
    )


def _top_stocks_by_return(wh: Warehouse, stocks_df: DataFrame, k: int) -> DataFrame:
    returns_df = Measures(first=m.earliest(CLOSE), total_return=m.price_return()).by(
        wh.facts, "stock_key"
    )
    stock_returns_df = stocks_df.join(
        returns_df.dropna(subset="first").drop("first"), "stock_key"
    )
    return stock_returns_df.orderBy(
        F.desc_nulls_first("total_return"), "symbol", "stock_key"
    ).limit(k)


def _aggregate_by_sector(wh: Warehouse) -> DataFrame:
    measures = Measures(avg_return=m.mean(RETURN, 4), volatility=m.volatility())
    return (
        star(wh, wh.facts, measures, SECTOR).groupBy("sector_name").agg(*measures.final)
    )


def _aggregate_by_dimension(
    wh: Warehouse, dimension: Dimension, *group_cols: str
) -> DataFrame:
    measures = Measures(
        total_rows=m.rows(),
        stock_count=m.distinct("stock_key"),
        avg_return=m.mean(RETURN, 4),
        volatility=m.volatility(),
        total_vol_b=m.total(VOLUME, 2, BILLIONS),
    )
    return (
        star(wh, wh.facts, measures, dimension, by=["stock_key"])
        .groupBy(*group_cols)
        .agg(*measures.final)
        .orderBy(F.desc_nulls_first("avg_return"), *group_cols)
    )


def _get_stocks_with_sector(wh: Warehouse, sector: str | None) -> DataFrame:
    joined_df = join_dimensions(wh, wh.current_stocks, SECTOR)
    stocks_df = joined_df.selectExpr(
        "stock_key", *STOCK.labels, "sector_name as sector", TIER.key
    )
    return stocks_df.filter(F.col("sector") == sector) if sector else stocks_df


def _build_insight_partials(
    wh: Warehouse, measures: Measures, start: Year, end: Year, sector: str | None
) -> DataFrame:
    facts_df = (
        get_dated_facts(wh, int(start), int(end))
        if start and end
        else get_dated_facts(wh)
    )
    return star(wh, facts_df, measures, by=["stock_key", "year"]).join(
        _get_stocks_with_sector(wh, sector), "stock_key"
    )

"""Market studies: concentration, seasonality, drawdowns, volume spikes, and point-in-time history.

The studies track each symbol across all its versions and deduplicate to one bar per day; see
:func:`closebell.reports.star.get_symbol_bars`.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions import dates, exact
from closebell.functions.tiers import UNKNOWN_TIER
from closebell.operators.ordering import with_preceding_aggregates
from closebell.operators.versions import (
    get_current_versions,
    with_sector_name,
    join_version_as_of,
)
from closebell.reports import measures as m
from closebell.reports.measures import CLOSE, RETURN, VOLUME, Measures
from closebell.reports.star import (
    ALL_STOCK_VERSIONS,
    SECTOR,
    get_dated_facts,
    join_facts_to_dimensions,
    star,
    get_symbol_bars,
)
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Warehouse

ADJUSTED_CLOSE = "adj_close_price"
# A stock's daily volume above this many shares counts as a spike.
SPIKE_VOLUME = 500_000_000


def point_in_time_bars(wh: Warehouse) -> DataFrame:
    """Join each dated fact of a known stock, including duplicates, to the company version valid on its date."""
    attributes = ["version", "company_name", "industry", "market_cap_tier"]
    bar_columns = ["price_key", "symbol", "full_date", CLOSE]
    bars = join_facts_to_dimensions(wh, get_dated_facts(wh), ALL_STOCK_VERSIONS).select(
        *bar_columns
    )
    return join_version_as_of(bars, wh.stocks, attributes).select(
        *bar_columns, "valid_stock_key", *attributes
    )


def sector_performance_as_was(wh: Warehouse) -> DataFrame:
    """Return yearly metrics by point-in-time sector, with the count of bars whose company was later reclassified."""
    measures = Measures(
        bar_count=m.rows(),
        num_stocks=m.Measure("count(symbol)"),
        reclassified_bars=m.count_where("reclassified", "reclassified"),
        avg_daily_return_pct=m.mean(RETURN, 4),
        volatility=m.volatility(),
    )
    stocks_with_sector = with_sector_name(wh.stocks, wh.sectors)
    current_sectors = get_current_versions(stocks_with_sector).selectExpr(
        "symbol", "sector_name as sector_now"
    )
    is_reclassified = F.expr("not sector_name <=> sector_now")
    versions = stocks_with_sector.join(current_sectors, "symbol", "left").withColumn(
        "reclassified", is_reclassified
    )
    bars = join_version_as_of(
        get_symbol_bars(wh, RETURN), versions, ["sector_name", "reclassified"]
    )
    symbol_partials = measures.partial(
        bars.dropna(subset="sector_name"), "sector_name", "year", "symbol"
    )
    return symbol_partials.groupBy("sector_name", "year").agg(*measures.final)


def tier_transition_returns(wh: Warehouse) -> DataFrame:
    """Aggregate price returns by each company's initial and current market cap tier."""
    return_expr = exact.percent_change(
        f"min_by({CLOSE}, date_key)", f"max_by({CLOSE}, date_key)"
    )
    returns = (
        get_symbol_bars(wh, CLOSE)
        .filter(f"{CLOSE} > 0")
        .groupBy("symbol")
        .agg(F.expr(f"{return_expr} as return_pct"))
    )
    tier_expr = f"coalesce(market_cap_tier, '{UNKNOWN_TIER}')"
    transitions = wh.stocks.groupBy("symbol").agg(
        F.expr(f"min_by({tier_expr}, struct(version, stock_key)) as from_tier"),
        F.expr(f"max_by({tier_expr}, if(is_current, stock_key, null)) as to_tier"),
    )
    return (
        returns.join(transitions.dropna(subset="to_tier"), "symbol")
        .groupBy("from_tier", "to_tier")
        .agg(
            F.count("*").alias("num_stocks"),
            F.expr(
                f"{exact.mean('sum(return_pct) * 100', 'count(*)', 2, exponent=-2)} as avg_return_pct"
            ),
            F.max("return_pct").alias("best_return_pct"),
        )
    )


def sector_volume_momentum(wh: Warehouse) -> DataFrame:
    """Return each sector's share of monthly volume and its volume change from the previous calendar month."""
    measures = Measures(total_volume=m.total(VOLUME, 0))
    previous_month_window = (
        Window.partitionBy("sector_name")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    return (
        star(
            wh,
            get_symbol_bars(wh, VOLUME, SECTOR.key).filter(f"{VOLUME} >= 0"),
            measures,
            SECTOR,
            by=["year", "month"],
        )
        .groupBy("sector_name", "year", "month")
        .agg(*measures.final)
        .withColumns(
            {
                "market": F.sum("total_volume").over(
                    Window.partitionBy("year", "month")
                ),
                "previous": F.max("total_volume").over(previous_month_window),
            }
        )
        .select(
            "sector_name",
            dates.month_label().alias("month"),
            "total_volume",
            F.expr(
                f"{exact.divide_decimals('total_volume * 100', 'market', 2)} as share_pct"
            ),
            F.expr(
                f"{exact.divide_decimals('(total_volume - previous) * 100', 'previous', 2, 28)} as mom_change_pct"
            ),
        )
    )


def volume_concentration(wh: Warehouse) -> DataFrame:
    """Rank symbols by total volume, with their share, cumulative share and ratio to the next-ranked symbol."""
    traded_bars = get_symbol_bars(wh, VOLUME).filter(f"{VOLUME} > 0")
    totals = materialize(
        Measures(total_volume=m.total(VOLUME, 0)).by(traded_bars, "symbol")
    )
    # In ascending volume order, the maximum over the preceding rows is the next-ranked symbol's total.
    running_totals = with_preceding_aggregates(
        totals,
        keys=[],
        order=[F.col("total_volume"), F.desc("symbol")],
        aggregates={
            "below": ("sum", "1"),
            "volume_below": ("sum", "total_volume"),
            "next": ("max", "total_volume"),
        },
    )
    market_totals = totals.selectExpr(
        "struct(count(*) as symbols, sum(total_volume) as volume)"
    ).scalar()
    cumulative_numerator = "(market.volume - coalesce(volume_below, 0)) * 100"
    return running_totals.withColumn("market", market_totals).selectExpr(
        "symbol",
        "total_volume",
        "market.symbols - coalesce(below, 0) as volume_rank",
        f"{exact.divide_decimals('total_volume * 100', 'market.volume', 6, 9)} as share_pct",
        f"{exact.divide_decimals(cumulative_numerator, 'market.volume', 6, 9)} as cumulative_share_pct",
        f"{exact.divide_decimals('total_volume', 'next', 2, 28)} as times_next",
    )


def quarter_seasonality(wh: Warehouse) -> DataFrame:
    """Return relative volume and volatility per sector and calendar quarter, pooled across all years.

    ``volume_index`` is the mean of each bar's volume normalized by its symbol's mean for that year, so 1 is the
    baseline and large stocks carry no more weight than small ones.
    """
    volume_sum = m.part("shares", f"sum(double({VOLUME}))", "sum")
    bar_count = m.rows()
    measures = Measures(
        bar_count=bar_count,
        volume_index=m.derive_measure(
            f"sum(_shares / usual) / {bar_count}", volume_sum, bar_count
        ),
        return_volatility=m.unrounded_volatility(),
    )
    bars = get_symbol_bars(wh, VOLUME, RETURN, SECTOR.key).filter(f"{VOLUME} > 0")
    symbol_year_window = Window.partitionBy("symbol", "year")
    return (
        star(wh, bars, measures, SECTOR, by=["symbol", "year", "quarter"])
        .withColumn(
            "usual",
            F.sum("_shares").over(symbol_year_window)
            / F.sum("_rows").over(symbol_year_window),
        )
        .groupBy("sector_name", "quarter")
        .agg(*measures.final)
    )


def drawdown_recovery(wh: Warehouse, months: int = 18) -> DataFrame:
    """Return each stock's maximum drawdown in adjusted close, and whether it exceeded the peak within ``months``."""
    running_window = (
        "over (partition by symbol order by full_date rows unbounded preceding)"
    )
    # Widening the numerator gives the quotient a scale of 26, enough to order any two price ratios exactly.
    ratio_to_peak = "cast(close as decimal(21,13)) / peak.close"
    drawdown_expr = f"if(close < peak.close, struct({ratio_to_peak} as fraction_left, full_date, close, peak), null)"
    return (
        get_symbol_bars(wh, ADJUSTED_CLOSE)
        .selectExpr("symbol", "full_date", f"{ADJUSTED_CLOSE} as close")
        .filter("close > 0")
        .selectExpr(
            "*",
            f"max(struct(close, -unix_date(full_date) as age, full_date)) {running_window} as peak",
        )
        .selectExpr("*", f"{drawdown_expr} as fall")
        .selectExpr("*", "min(fall) over (partition by symbol) as trough")
        .dropna(subset="trough")
        .groupBy("symbol", "trough")
        .agg(
            F.expr(
                "min(full_date) filter (where full_date > trough.full_date and close > trough.peak.close) as back"
            )
        )
        .selectExpr(
            "symbol",
            "trough.peak.full_date as peak_date",
            "trough.full_date as trough_date",
            f"-{exact.percent_change('trough.peak.close', 'trough.close')} as max_drawdown_pct",
            "back as recovery_date",
            f"(back <= add_months(trough.full_date, {int(months)})) is true as recovered_in_{int(months)}_months",
        )
    )


def volume_spike_market_moves(
    wh: Warehouse, threshold: int = SPIKE_VOLUME
) -> DataFrame:
    """Return weekday bars with volume above ``threshold``, with the previous, same and next day's mean market return."""
    weekday_bars = get_symbol_bars(wh, VOLUME, RETURN).filter(
        dates.is_weekday("full_date")
    )
    bars = materialize(weekday_bars.select("symbol", "full_date", VOLUME, RETURN))
    # The aggregate has at most one row per calendar day, so an unpartitioned window and a broadcast are safe.
    daily_returns = Measures(market_return_pct=m.mean(RETURN, 4)).by(bars, "full_date")
    market_returns = daily_returns.selectExpr(
        "full_date",
        "lag(market_return_pct) ignore nulls over (order by full_date) as previous_market_return_pct",
        "market_return_pct",
        "lead(market_return_pct) ignore nulls over (order by full_date) as next_market_return_pct",
    )
    spikes = bars.filter(F.col(VOLUME) > threshold)
    return spikes.join(F.broadcast(market_returns), "full_date").select(
        *spikes.columns, *market_returns.columns[1:]
    )


def adjusted_total_return(wh: Warehouse) -> DataFrame:
    """Return each symbol's raw price return, its split- and dividend-adjusted return, and their difference."""

    def period_return(column: str) -> str:
        return exact.percent_change(
            f"min_by({column}, date_key)", f"max_by({column}, date_key)"
        )

    return (
        get_symbol_bars(wh, CLOSE, ADJUSTED_CLOSE)
        .filter(f"{CLOSE} > 0 and {ADJUSTED_CLOSE} > 0")
        .groupBy("symbol")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.expr(f"{period_return(CLOSE)} as price_return_pct"),
            F.expr(f"{period_return(ADJUSTED_CLOSE)} as adjusted_return_pct"),
        )
        .withColumn(
            "difference_pct",
            F.expr(exact.round_to_scale("adjusted_return_pct - price_return_pct", 2)),
        )
    )


def sector_holding_returns(wh: Warehouse, years: int = 3) -> DataFrame:
    """Return each sector's equal-weight monthly growth, plus sector and market growth compounded over ``years``.

    A stock's growth is the ratio of its last adjusted closes in two consecutive months, attributed to its sector at
    the start of that interval. Compounded growth is null if any month in the rolling window is missing.
    """
    month_ends = (
        get_symbol_bars(wh, ADJUSTED_CLOSE, SECTOR.key)
        .filter(f"{ADJUSTED_CLOSE} > 0")
        .groupBy("symbol", F.expr("year * 12 + month - 1 as period"))
        .agg(
            F.max_by(ADJUSTED_CLOSE, "date_key").alias("close"),
            F.max_by(SECTOR.key, "date_key").alias(SECTOR.key),
        )
    )
    previous_month = "lag(struct(period, close, sector_key)) over (partition by symbol order by period)"
    stock_growth = (
        month_ends.selectExpr("period", "close", f"{previous_month} as before")
        .filter("before.period = period - 1")
        .selectExpr(
            "period",
            "before.sector_key",
            "double(close) / double(before.close) as growth",
        )
    )
    sector_months = (
        with_sector_name(stock_growth, wh.sectors)
        .groupBy("sector_name", "period")
        .agg(F.count("*").alias("num_stocks"), F.sum("growth").alias("growth"))
    )

    def compound_growth(growth_col: str, partition_clause: str = "") -> str:
        window = f"over ({partition_clause} order by period range {12 * years - 1} preceding)"
        return f"if(count({growth_col}) {window} = {12 * years}, exp(sum(ln({growth_col})) {window}), null)"

    # The grain is now one row per sector and month. Market growth is set on only one row per month.
    market_growth_expr = """if(row_number() over (partition by period order by sector_name) = 1,
        sum(growth) over (partition by period) / sum(num_stocks) over (partition by period), null)"""
    return (
        sector_months.selectExpr(
            "*",
            "growth / num_stocks as monthly_growth",
            f"{market_growth_expr} as market_growth",
        )
        .selectExpr(
            "sector_name",
            "make_date(period div 12, period % 12 + 1, 1) as month_start",
            "num_stocks",
            "monthly_growth",
            f"{compound_growth('monthly_growth', 'partition by sector_name')} as growth_{years}y",
            f"{compound_growth('market_growth')} as market_growth_{years}y",
        )
        .dropna(subset="sector_name")
    )


def likely_splits(wh: Warehouse, min_ratio: Decimal = Decimal("1.2")) -> DataFrame:
    """Detect likely splits from jumps in the ratio of close to adjusted close. A ``split_ratio`` of 2 is two-for-one.

    The reports use the unadjusted close, so they misstate the price return of these stocks. The split ratio must
    reach ``min_ratio``, or its inverse for a reverse split; dividends cause much smaller changes.
    """
    denominator = f"({CLOSE} * before.{ADJUSTED_CLOSE})"
    numerator = f"(before.{CLOSE} * {ADJUSTED_CLOSE})"
    previous_bar = f"lag(struct(full_date, {CLOSE}, {ADJUSTED_CLOSE})) over (partition by symbol order by full_date)"
    return (
        get_symbol_bars(wh, CLOSE, ADJUSTED_CLOSE)
        .filter(f"{CLOSE} > 0 and {ADJUSTED_CLOSE} > 0")
        .selectExpr("*", f"{previous_bar} as before")
        .filter(
            f"greatest({numerator}, {denominator}) >= {min_ratio:f}BD * least({numerator}, {denominator})"
        )
        .selectExpr(
            "symbol",
            "before.full_date as previous_date",
            "full_date",
            f"before.{CLOSE} as previous_close",
            CLOSE,
            f"double({numerator}) / double({denominator}) as split_ratio",
        )
    )

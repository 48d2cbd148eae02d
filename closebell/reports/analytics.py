"""The twelve analytical reports. Each includes only facts that reference a current stock version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from closebell.functions import dates, exact
from closebell.functions.tiers import UNKNOWN_TIER
from closebell.operators.ordering import with_moving_averages
from closebell.operators.skew import can_broadcast
from closebell.reports import measures as m
from closebell.reports.measures import (
    BILLIONS,
    CLOSE,
    HIGH,
    LOW,
    MILLIONS,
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
    get_dated_facts,
    filter_facts_by_member,
    join_dimensions,
    join_facts_to_dimensions,
    star,
)
from closebell.schemas import SECTORS
from closebell.sources.warehouse import Warehouse

# Labels for the rolled-up columns of subtotal rows.
ALL_SECTORS = "★ ALL SECTORS"
ALL_YEARS = "★ ALL YEARS"
ALL_REGIONS = "★ ALL REGIONS"

_STOCK_LABELS = ("symbol", "company_name", "sector_name", "market_cap_tier")


def top_total_return(wh: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` stocks by percent change from first to last close, with their current market cap tier."""
    measures = Measures(first=m.earliest(CLOSE), last=m.latest(CLOSE))
    stocks_df = join_dimensions(
        wh, wh.current_stocks.select("stock_key", *STOCK.labels, TIER.key), TIER
    )
    symbol_window = Window.partitionBy("symbol")
    return (
        star(wh, get_dated_facts(wh), measures, SECTOR, by=["stock_key"])
        .join(stocks_df, "stock_key")
        .repartition("symbol")
        .groupBy(*_STOCK_LABELS)
        .agg(*measures.final)
        .dropna(subset="first")
        .withColumns(
            {
                "first": F.min("first").over(symbol_window),
                "last": F.max("last").over(symbol_window),
            }
        )
        .selectExpr(
            *_STOCK_LABELS,
            f"{exact.round_to_scale('first.value', 2)} as start_price",
            f"{exact.round_to_scale('last.value', 2)} as end_price",
            f"{exact.percent_change('first.value', 'last.value')} as total_return_pct",
        )
        .orderBy(F.desc_nulls_first("total_return_pct"), *_STOCK_LABELS)
        .limit(k)
    )


def sector_performance(wh: Warehouse) -> DataFrame:
    """Return mean daily return, volatility, best and worst day and volume per sector, highest mean return first."""
    measures = Measures(
        num_stocks=m.distinct("symbol"),
        total_trading_days=m.rows(),
        avg_daily_return_pct=m.mean(RETURN, 4),
        volatility_stddev=m.volatility(),
        avg_daily_spread=m.mean(SPREAD, 2),
        best_single_day_pct=m.rounded_max(RETURN),
        worst_single_day_pct=m.rounded_min(RETURN),
        avg_daily_volume=m.mean_volume(),
    )
    return (
        star(wh, wh.facts, measures, STOCK, SECTOR)
        .groupBy("sector_name")
        .agg(*measures.final)
        .orderBy(F.desc_nulls_first("avg_daily_return_pct"), "sector_name")
    )


def monthly_sector_volume(wh: Warehouse, from_year: int = 2023) -> DataFrame:
    """Return weekday trading volume per month and sector, sorted by descending volume within each month."""
    measures = Measures(
        total_volume_millions=m.total(VOLUME, 2, MILLIONS),
        avg_daily_volume=m.mean_volume(),
        active_stocks=m.distinct("symbol"),
    )
    return (
        star(
            wh,
            get_dated_facts(wh, from_year, weekdays=True),
            measures,
            STOCK,
            SECTOR,
            by=["year", "month"],
        )
        .groupBy("year", "month", "sector_name")
        .agg(*measures.final)
        .orderBy(
            "year", "month", F.desc_nulls_first("total_volume_millions"), "sector_name"
        )
        .withColumn("month_name", dates.month_name(dates.month_start()))
        .select("year", "month", "month_name", "sector_name", *measures.names)
    )


def most_volatile_stocks(wh: Warehouse, k: int = 15) -> DataFrame:
    """Return the top ``k`` stocks by mean high-low spread relative to close. Zero closes are excluded from that mean."""
    measures = Measures(
        avg_daily_spread=m.mean(SPREAD, 2),
        avg_spread_pct_of_price=m.relative_spread(),
        return_volatility=m.volatility(),
        all_time_high=m.rounded_max(HIGH),
        all_time_low=m.rounded_min(LOW),
    )
    return (
        star(wh, wh.facts, measures, STOCK, SECTOR, TIER)
        .groupBy(*_STOCK_LABELS)
        .agg(*measures.final)
        .orderBy(F.desc_nulls_first("avg_spread_pct_of_price"), *_STOCK_LABELS)
        .limit(k)
    )


def sector_year_over_year(
    wh: Warehouse, years: tuple[int, int] = (2022, 2026)
) -> DataFrame:
    """Return the mean close per sector and year, with the year-over-year change computed from the rounded means."""
    measures = Measures(
        avg_price=m.mean(CLOSE, 2),
        avg_return_pct=m.mean(RETURN, 4),
        total_vol_millions=m.total(VOLUME, 0, MILLIONS),
    )
    previous_year_window = (
        Window.partitionBy("sector_name").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        star(wh, get_dated_facts(wh, *years), measures, STOCK, SECTOR, by=["year"])
        .groupBy("sector_name", "year")
        .agg(*measures.final)
        .withColumn("previous", F.max("avg_price").over(previous_year_window))
        .withColumn(
            "yoy_price_change_pct",
            F.expr(exact.percent_change("previous", "avg_price")),
        )
        .drop("previous")
        .orderBy("sector_name", "year")
    )


def top_volume_days(wh: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` fact rows by volume, breaking ties by ascending date and then symbol."""
    facts_df = get_dated_facts(wh).dropna(subset=VOLUME)
    if not can_broadcast(STOCK.rows(wh)):
        # Filter out facts below the k-th highest per-stock maximum volume to avoid shuffling all facts for the join.
        max_volumes_df = join_dimensions(
            wh,
            facts_df.groupBy(STOCK.key, SECTOR.key).agg(F.max(VOLUME).alias("peak")),
            STOCK,
            SECTOR,
        )
        threshold_df = (
            max_volumes_df.orderBy(F.desc("peak"))
            .limit(k)
            .selectExpr(f"if(count(*) = {int(k)}, min(peak), {-(2**63)})")
        )
        facts_df = facts_df.filter(F.col(VOLUME) >= threshold_df.scalar())
    return (
        join_facts_to_dimensions(wh, facts_df, STOCK, SECTOR)
        .orderBy(F.desc(VOLUME), "date_key", "symbol", "price_key")
        .limit(k)
        .select(
            "full_date",
            dates.day_name("full_date").alias("day_name"),
            dates.fiscal_quarter("full_date").alias("fiscal_quarter"),
            *STOCK.labels,
            "sector_name",
            VOLUME,
            F.expr(f"{exact.round_to_scale(CLOSE, 2)} as close_price"),
            F.expr(f"{exact.round_to_scale(RETURN, 2)} as daily_return_pct"),
            F.expr(f"{exact.round_to_scale(SPREAD, 2)} as price_swing"),
        )
    )


def tier_risk_return(wh: Warehouse) -> DataFrame:
    """Compare the known market cap tiers by return, volatility and Sharpe ratio proxy, largest tier first."""
    measures = Measures(
        num_stocks=m.distinct("symbol"),
        trading_day_records=m.rows(),
        avg_daily_return_pct=m.mean(RETURN, 4),
        risk_stddev=m.volatility(),
        sharpe_ratio_proxy=m.sharpe_proxy(),
        avg_volume_millions=m.mean(VOLUME, 2, MILLIONS),
        avg_price_spread=m.mean(SPREAD, 2),
    )
    min_cap_billions = exact.round_to_scale(
        f"min_market_cap * {exact.power_of_ten(-BILLIONS)}", BILLIONS, 19
    )
    return (
        star(wh, wh.facts, measures, STOCK, TIER)
        .filter(F.col("market_cap_tier") != UNKNOWN_TIER)
        .groupBy("market_cap_tier", F.expr(f"{min_cap_billions} as min_cap_billion"))
        .agg(*measures.final)
        .orderBy(F.desc_nulls_first("min_cap_billion"), "market_cap_tier")
    )


def quarterly_performance(wh: Warehouse, from_year: int = 2024) -> DataFrame:
    """Return market-wide metrics per quarter, including the percentage of stock-days that closed above their open."""
    measures = Measures(
        active_stocks=m.distinct("symbol"),
        trading_records=m.rows(),
        avg_close_price=m.mean(CLOSE, 2),
        avg_daily_return=m.mean(RETURN, 4),
        total_vol_billions=m.total(VOLUME, 2, BILLIONS),
        avg_daily_spread=m.mean(SPREAD, 2),
        positive_days=m.rising(),
        negative_days=m.falling(),
        pct_positive_days=m.positive_return_pct(),
    )
    return (
        star(
            wh, get_dated_facts(wh, from_year), measures, STOCK, by=["year", "quarter"]
        )
        .groupBy("year", F.expr("concat('Q', quarter) as fiscal_quarter"))
        .agg(*measures.final)
        .orderBy("year", "fiscal_quarter")
    )


def moving_averages(
    wh: Warehouse,
    sector: str = "Technology",
    from_year: int = 2024,
    lengths: Sequence[int] = (30, 90),
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return a sector's facts with per-symbol moving averages of the close (30 and 90 rows by default), unordered.

    Window frames count rows rather than days and start at ``from_year``, so the earliest frames are partial.
    """
    sector_facts_df = filter_facts_by_member(
        wh, get_dated_facts(wh, from_year), SECTORS, sector
    )
    facts_df = join_facts_to_dimensions(wh, sector_facts_df, STOCK.only("symbol"))
    facts_df = facts_df.select("price_key", "full_date", "symbol", CLOSE, VOLUME)
    if symbols is not None:
        facts_df = facts_df.filter(F.col("symbol").isin(*symbols))
    window_sizes = {f"ma_{length}_day": length for length in lengths}
    return with_moving_averages(
        facts_df, ["symbol"], ["full_date", "price_key"], CLOSE, window_sizes
    ).selectExpr(
        "price_key",
        "full_date",
        "symbol",
        f"{exact.round_to_scale(CLOSE, 2)} as daily_close",
        *(f"{exact.round_to_scale(name, 2)} as {name}" for name in window_sizes),
        f"{exact.round_to_scale(f'{VOLUME} * {exact.power_of_ten(-MILLIONS)}', 2)} as volume_millions",
    )


def country_exchange_profile(wh: Warehouse) -> DataFrame:
    """Return stock counts and trading metrics per home country and exchange. Prices are not currency-converted."""
    measures = Measures(
        num_stocks=m.distinct("symbol"),
        avg_close_price=m.mean(CLOSE, 2),
        avg_daily_return=m.mean(RETURN, 4),
        avg_volume_millions=m.mean(VOLUME, 2, MILLIONS),
        return_volatility=m.volatility(),
        total_records=m.rows(),
    )
    group_keys = (*COUNTRY.labels, "exchange_code")
    return (
        star(wh, wh.facts, measures, STOCK, COUNTRY, EXCHANGE)
        .groupBy(*group_keys)
        .agg(*measures.final)
        .orderBy(
            F.desc("num_stocks"), F.desc_nulls_first("avg_daily_return"), *group_keys
        )
    )


def sector_year_rollup(
    wh: Warehouse, years: tuple[int, int] = (2022, 2026)
) -> DataFrame:
    """Roll up trading metrics by sector and year, with a subtotal after each sector and the grand total last."""
    measures = Measures(
        trading_records=m.rows(),
        avg_close_price=m.mean(CLOSE, 2),
        avg_daily_return_pct=m.mean(RETURN, 4),
        total_vol_billions=m.total(VOLUME, 2, BILLIONS),
        return_volatility=m.volatility(),
    )
    subtotal_labels = {"sector": ALL_SECTORS, "year": ALL_YEARS}
    partial_agg_df = star(
        wh, get_dated_facts(wh, *years), measures, STOCK, SECTOR, by=["year"]
    )
    return _aggregate_with_subtotals(
        _add_placeholder_row(partial_agg_df).rollup(*subtotal_labels),
        measures,
        subtotal_labels,
        "trading_records",
    )


def sector_year_region_cube(
    wh: Warehouse, years: tuple[int, int] = (2023, 2026)
) -> DataFrame:
    """Compute return, volatility and volume for every combination of sector, year and region, including subtotals.

    The cube's eight grouping sets expand the partial aggregates per stock and year rather than the raw fact rows.
    """
    measures = Measures(
        records=m.rows(),
        num_stocks=m.distinct("symbol"),
        avg_daily_return_pct=m.mean(RETURN, 4),
        volatility=m.volatility(),
        total_vol_billions=m.total(VOLUME, 2, BILLIONS),
    )
    subtotal_labels = {"sector": ALL_SECTORS, "year": ALL_YEARS, "region": ALL_REGIONS}
    partial_agg_df = star(
        wh, get_dated_facts(wh, *years), measures, STOCK, SECTOR, COUNTRY, by=["year"]
    )
    return _aggregate_with_subtotals(
        _add_placeholder_row(partial_agg_df).cube(*subtotal_labels),
        measures,
        subtotal_labels,
        "records",
    )


def _add_placeholder_row(partial_agg_df: DataFrame) -> DataFrame:
    """Append an all-null partial aggregate row, because Spark returns no grand total for empty input."""
    placeholder_df = partial_agg_df.sparkSession.sql(
        "select cast(null as string) as sector_name"
    )
    return partial_agg_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).withColumnRenamed("sector_name", "sector")


def _aggregate_with_subtotals(
    grouped: GroupedData,
    measures: Measures,
    subtotal_labels: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    grouping_flags = {key: f"_all_{key}" for key in subtotal_labels}
    return (
        grouped.agg(
            *measures.final,
            *(
                F.expr(f"grouping({key}) = 1 as {flag}")
                for key, flag in grouping_flags.items()
            ),
        )
        .filter(f"{count_col} > 0 or ({' and '.join(grouping_flags.values())})")
        .orderBy(
            *(
                sort_col
                for key, flag in grouping_flags.items()
                for sort_col in (F.col(flag), F.asc_nulls_last(key))
            )
        )
        .selectExpr(
            *(
                f"if({flag}, '{subtotal_labels[key]}', string({key})) as {key}"
                for key, flag in grouping_flags.items()
            ),
            *measures.names,
        )
    )


# Daily reports need facts at daily grain. Quarterly reports can share one fact scan that aggregates QUARTERLY_MEASURES.
DAILY_REPORTS = (monthly_sector_volume, top_volume_days, moving_averages)
QUARTERLY_REPORTS = (
    top_total_return,
    sector_performance,
    most_volatile_stocks,
    sector_year_over_year,
    tier_risk_return,
    quarterly_performance,
    country_exchange_profile,
    sector_year_rollup,
    sector_year_region_cube,
)
QUARTERLY_MEASURES = (
    *(m.mean(column, 2) for column in (CLOSE, SPREAD, VOLUME)),
    *(m.rounded_max(column) for column in (HIGH, RETURN)),
    *(m.rounded_min(column) for column in (LOW, RETURN)),
    m.price_return(),
    m.volatility(),
    m.relative_spread(),
    m.rising(),
    m.falling(),
)

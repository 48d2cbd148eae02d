"""Data quality audits that identify the rows and symbols behind a failed check."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import schemas
from closebell.functions import dates, exact
from closebell.operators.facts import validate_bars
from closebell.operators.ordering import with_preceding_aggregates
from closebell.operators.skew import join_codes, join_lookup
from closebell.operators.upkeep import (
    filter_facts_by_date_range,
    count_facts_per_stock_day,
)
from closebell.reports import measures as m
from closebell.reports.measures import CLOSE, HIGH, LOW, OPEN, RETURN, SPREAD, Measures
from closebell.reports.star import (
    ALL_STOCK_VERSIONS,
    get_dated_facts,
    each_day,
    join_dimensions,
)
from closebell.schemas import TableSchema
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Warehouse

STALE_DAYS = 30


def build_price_error_conditions(
    open_col: str, high_col: str, low_col: str, close_col: str, return_col: str
) -> dict[str, str]:
    """Build the SQL conditions for the live data quality counters from the given column names."""
    return {
        "bad_prices": f"{open_col} <= 0 or {close_col} <= 0",
        "bad_hl": f"{high_col} < {low_col}",
        "nulls": f"{open_col} is null or {close_col} is null",
        "null_returns": f"{return_col} is null",
    }


QUALITY_COUNTERS = {
    name: m.count_where(name, condition)
    for name, condition in build_price_error_conditions(
        OPEN, HIGH, LOW, CLOSE, RETURN
    ).items()
}


def quality_summary(wh: Warehouse) -> DataFrame:
    """Count facts with invalid or missing prices in one row. The counters are null, not 0, if there are no facts."""
    counts_df = Measures(total_rows=m.rows(), **QUALITY_COUNTERS).by(wh.facts)
    null_if_empty_exprs = (
        f"if(total_rows > 0, `{name}`, null) as `{name}`" for name in QUALITY_COUNTERS
    )
    return counts_df.selectExpr("total_rows", *null_if_empty_exprs)


def find_constraint_violations(
    df: DataFrame, schema: TableSchema, wh: Warehouse
) -> DataFrame:
    """Return one row per value in ``df`` that violates a not-null, foreign key or length constraint, in one pass."""
    checks = [(column, "not_null", f"{column} is null") for column in schema.required]
    checks += [
        (column, "length", f"char_length({column}) > {limit}")
        for column, limit in schema.max_lengths.items()
    ]
    checks += [
        (key, "foreign_key", f"{key} is not null and _unknown_{key}")
        for key in schema.foreign_keys
    ]
    for key in schema.foreign_keys:
        df = _flag_orphan_keys(df, key, wh, row_id=schema.key)
    stack_args = ", ".join(
        f"'{column}', '{rule}', {condition}" for column, rule, condition in checks
    )
    return (
        df.filter(" or ".join(f"({condition})" for *_, condition in checks))
        .selectExpr(
            f"'{schema.name}' as table_name",
            f"bigint({schema.key}) as row_key",
            f"stack({len(checks)}, {stack_args}) as (column_name, rule, broken)",
        )
        .filter("broken")
        .drop("broken")
    )


def constraint_violations(
    wh: Warehouse, tables: Sequence[TableSchema] = (schemas.FACTS, schemas.STOCKS)
) -> DataFrame:
    """Run :func:`find_constraint_violations` on stored tables, since Parquet does not enforce constraints."""
    return reduce(
        DataFrame.union,
        (
            find_constraint_violations(wh.table(schema.name), schema, wh)
            for schema in tables
        ),
    )


def key_violations(
    wh: Warehouse, tables: Sequence[TableSchema] = schemas.STAR_TABLES
) -> DataFrame:
    """Return one row per duplicated primary or natural key value, with the lowest row key among the duplicates."""

    def find_duplicate_keys(
        schema: TableSchema, rule: str, columns: Sequence[str]
    ) -> DataFrame:
        grouped = wh.table(schema.name).groupBy(*columns)
        return (
            grouped.agg(
                F.min(schema.key).alias("first_row_key"),
                F.count("*").alias("row_count"),
            )
            .filter("row_count > 1")
            .selectExpr(
                f"'{schema.name}' as table_name",
                f"'{rule}' as rule",
                "first_row_key",
                "row_count",
            )
        )

    constraints = [(schema, "primary_key", [schema.key]) for schema in tables]
    constraints += [
        (schema, "natural_key", schema.natural_key)
        for schema in tables
        if schema.natural_key
    ]
    return reduce(
        DataFrame.union,
        (find_duplicate_keys(*constraint) for constraint in constraints),
    )


def conflicting_bars(wh: Warehouse) -> DataFrame:
    """Return stock-days whose duplicate facts conflict, with the first-loaded and last-loaded close.

    Deduplication keeps the first-loaded fact. That is lossless for exact duplicates, but would discard a correction here.
    """
    variants_df = wh.facts.groupBy(*schemas.STOCK_DAY_KEYS, *schemas.MEASURES).agg(
        F.count("*").alias("copies"),
        F.min("price_key").alias("first_key"),
        F.max("price_key").alias("last_key"),
    )
    stock_days_df = variants_df.groupBy(*schemas.STOCK_DAY_KEYS).agg(
        F.sum("copies").alias("fact_count"),
        F.count("*").alias("variant_count"),
        F.min_by(CLOSE, "first_key").alias("first_close"),
        F.max_by(CLOSE, "last_key").alias("last_close"),
    )
    return stock_days_df.filter("variant_count > 1")


def derived_measure_mismatches(wh: Warehouse) -> DataFrame:
    """Return stored price changes, returns and spreads that differ from the values recomputed from the prices.

    These measures are loaded as is from the source files. They were computed before the prices were rounded, so
    differences within the rounding tolerance are ignored. A null is reported unless the recomputed value is also null.
    """
    price_tolerance = "0.0001"
    return_tolerance = f"{price_tolerance} + try_divide(100 * {price_tolerance} * (abs({OPEN}) + abs({CLOSE})), {OPEN} * {OPEN})"
    rules = {
        "price_change": (f"{CLOSE} - {OPEN}", price_tolerance),
        RETURN: (exact.percent_change(OPEN, CLOSE, 4, precision=20), return_tolerance),
        SPREAD: (f"{HIGH} - {LOW}", price_tolerance),
    }
    stack_args = ", ".join(
        f"'{name}', {exact.round_to_scale(name, 4, 20)}, {exact.round_to_scale(expected, 4, 20)},"
        f" coalesce(abs({name} - ({expected})) > {tolerance}, not {name} <=> ({expected}))"
        for name, (expected, tolerance) in rules.items()
    )
    comparison_df = wh.facts.selectExpr(
        "price_key",
        f"stack(3, {stack_args}) as (column_name, stored, expected, differs)",
    )
    return comparison_df.filter("differs").drop("differs")


def version_history_audit(wh: Warehouse) -> DataFrame:
    """Return symbols whose SCD Type 2 history has overlaps, gaps, reversed date ranges or invalid current flags."""
    error_conditions = {
        "overlap_count": "effective_from <= covered_to",
        "gap_count": "datediff(effective_from, covered_to) >= 2",
        "flag_conflicts": f"is_current != (effective_to = date'{dates.OPEN_END_DATE}')",
        "reversed_rows": "effective_to < effective_from",
    }
    versions_df = wh.stocks.select(
        "symbol", "stock_key", "effective_from", "effective_to", "is_current"
    )
    return (
        with_preceding_aggregates(
            versions_df,
            ["symbol"],
            ["effective_from", "stock_key"],
            {"covered_to": ("max", "effective_to")},
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("version_rows"),
            F.count_if("is_current").alias("current_rows"),
            *(
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in error_conditions.items()
            ),
        )
        .filter(f"current_rows != 1 or greatest({', '.join(error_conditions)}) > 0")
    )


def symbol_coverage(wh: Warehouse, stale_days: int = STALE_DAYS) -> DataFrame:
    """Report each symbol's completeness and freshness, relative to the weekdays on which any stock traded.

    A symbol is stale if its last bar is more than ``stale_days`` before the market's last bar. The days of each month
    are encoded as a bitmask, which shrinks the facts about twentyfold before the first shuffle.
    """
    month_keys = ["year", "month"]
    stock_months_df = Measures(days=m.day_bits()).by(
        get_dated_facts(wh, weekdays=True), "stock_key", *month_keys
    )
    stock_months_df = materialize(
        join_dimensions(wh, stock_months_df, ALL_STOCK_VERSIONS)
    )
    # One row per calendar month, so an unpartitioned window and a broadcast are safe.
    market_months_df = (
        stock_months_df.groupBy(*month_keys)
        .agg(F.expr("bit_or(days) as open_days"))
        .selectExpr(
            "*",
            "sum(bit_count(open_days)) over (order by year, month) - bit_count(open_days) as open_before",
            "max(make_date(year, month, length(bin(open_days)) - 1)) over () as market_end",
        )
    )
    symbol_days_df = (
        stock_months_df.repartition("symbol")
        .groupBy("symbol", *month_keys)
        .agg(F.expr("bit_or(days) as days"))
        .join(F.broadcast(market_months_df), month_keys)
        .transform(each_day, "days")
        .selectExpr(
            "symbol",
            "market_end",
            "make_date(year, month, day) as full_date",
            "open_before + bit_count(open_days % shiftleft(1L, day)) as market_day",
        )
        .selectExpr(
            "*",
            "market_day - lag(market_day) over (partition by symbol order by market_day) - 1 as gap",
        )
    )
    coverage_df = symbol_days_df.groupBy("symbol").agg(
        F.expr("count(*) as days_present"),
        F.expr("min(full_date) as first_date"),
        F.expr("max(full_date) as last_date"),
        F.expr("sum(gap) as days_missing"),
        F.expr("max(gap) as longest_gap"),
        F.expr(
            f"datediff(max(market_end), max(full_date)) > {int(stale_days)} as is_stale"
        ),
    )
    symbols_df = wh.stocks.groupBy("symbol").agg(
        F.bool_or("is_current").alias("has_current")
    )
    return symbols_df.join(coverage_df, "symbol", "left").fillna(
        {"days_present": 0, "days_missing": 0, "longest_gap": 0, "is_stale": True}
    )


def _flag_orphan_keys(df: DataFrame, key: str, wh: Warehouse, row_id: str) -> DataFrame:
    """Add ``_unknown_<key>``, which is true where a foreign key has no matching dimension row."""
    flag_col = f"_unknown_{key}"
    if key == schemas.DATES.key:
        return df.withColumn(flag_col, ~dates.is_date_key_in_range())
    (dimension_df,) = (
        wh.table(schema.name) for schema in schemas.STAR_TABLES if schema.key == key
    )
    if key in schemas.LOOKUP_KEYS:
        return join_codes(
            df, dimension_df.selectExpr(key, f"false as {flag_col}"), key, "left"
        ).fillna({flag_col: True})
    # The stock dimension may be too large to broadcast, but there are usually few orphan keys.
    orphan_keys_df = materialize(
        df.select(key).distinct().join(dimension_df, key, "left_anti")
    )
    return join_lookup(
        df,
        orphan_keys_df.selectExpr(key, f"true as {flag_col}"),
        [key],
        "left",
        row_id=row_id,
    )


def calendar_coverage(wh: Warehouse) -> DataFrame:
    """Return each day in the date dimension with its fact count, distinct stock version count and ``is_gap`` flag.

    A gap is a trading day with no facts between two days that have facts. The calendar does not account for holidays,
    so market closures are also reported as gaps.
    """
    calendar_df = wh.table(schemas.DATES.name)
    daily_counts_df = (
        count_facts_per_stock_day(filter_facts_by_date_range(wh.facts))
        .groupBy("date_key")
        .agg(F.sum("cnt").alias("fact_rows"), F.count("*").alias("stock_count"))
    )
    # This unpartitioned window only covers a few thousand calendar days, regardless of the number of facts.
    min_date_key, max_date_key = (
        f"{agg_func}(if(fact_rows is null, null, date_key)) over ()"
        for agg_func in ("min", "max")
    )
    return calendar_df.join(daily_counts_df, "date_key", "left").selectExpr(
        *calendar_df.columns,
        "coalesce(fact_rows, 0) as fact_rows",
        "coalesce(stock_count, 0) as stock_count",
        f"(is_trading_day and fact_rows is null and date_key > {min_date_key} and date_key < {max_date_key}) is true as is_gap",
    )


def quarantine_backlog(quarantine_df: DataFrame, stocks_df: DataFrame) -> DataFrame:
    """Group unresolved quarantined records by their ``status`` on retry: the rejection reason, or ``loadable``.

    Each status has its record count, distinct symbol count, and earliest and latest quarantine date.
    """
    validated_df = validate_bars(
        quarantine_df.filter("resolved_on is null"), stocks_df, keep=["quarantined_at"]
    )
    return validated_df.groupBy(
        F.coalesce("reason", F.lit("loadable")).alias("status")
    ).agg(
        F.count("*").alias("open_lines"),
        F.count_distinct("symbol").alias("symbols"),
        F.expr("date(min(quarantined_at)) as oldest"),
        F.expr("date(max(quarantined_at)) as newest"),
    )

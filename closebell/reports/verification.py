"""Data quality checks for a loaded warehouse. A failed check is reported as a row and never raises an error.

Checks are conditions on metrics from a few shared table profiles, so adding a check adds no scan. The fact table is
scanned twice and pre-aggregated before any shuffle: dates and measures by stock and month, and keys by key combination.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import schemas
from closebell.functions import dates
from closebell.operators import seeds
from closebell.operators.dimensions import build_calendar
from closebell.operators.skew import join_codes
from closebell.operators.staging import TARGET_ROW_COUNT
from closebell.operators.upkeep import aggregate_stock_months
from closebell.sources.warehouse import Warehouse

MIN_SPAN_DAYS = 1095
RECENT_DAYS = 30

_ERROR_CONDITIONS = {
    "date_key_orphans": "day_key is null",
    **{
        f"null_{measure}": f"{measure} is null" for measure in schemas.REQUIRED_MEASURES
    },
    "high_below_low": "high_price < low_price",
    "unpriced_closes": "close_price <= 0",
    "negative_volumes": "volume < 0",
    "unpriced_others": "open_price <= 0 or high_price <= 0 or low_price <= 0",
}


def _count_table_rows(wh: Warehouse) -> DataFrame:
    has_calendar = schemas.DATES.name in wh.names
    calendar_df = (
        wh.table(schemas.DATES.name)
        if has_calendar
        else build_calendar(wh.sectors.sparkSession)
    )
    tables = {schemas.DATES.name: calendar_df} | {
        schema.name: wh.table(schema.name) for schema in schemas.LOOKUP_TABLES
    }
    names_df = reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' as name") for name, df in tables.items()),
    )
    return names_df.selectExpr(
        *(f"count_if(name = '{name}') as {name}_rows" for name in tables)
    )


def _profile_facts(wh: Warehouse) -> DataFrame:
    monthly_df = aggregate_stock_months(
        wh.facts.withColumn(
            "day_key", F.when(dates.is_date_key_in_range(), F.col("date_key"))
        ),
        "count(*) as fact_rows",
        "min(day_key) as first_key",
        "max(day_key) as last_key",
        *(
            f"count(*) filter (where {condition}) as {name}"
            for name, condition in _ERROR_CONDITIONS.items()
        ),
    )
    return monthly_df.selectExpr(
        "to_date(string(min(first_key)), 'yyyyMMdd') as first_day",
        "to_date(string(max(last_key)), 'yyyyMMdd') as last_day",
        "coalesce(sum(size(array_remove(array_remove(day_counts, 0L), 1L))), 0) as repeated_stock_days",
        *(
            f"coalesce(sum({name}), 0) as {name}"
            for name in ("fact_rows", *_ERROR_CONDITIONS)
        ),
    )


def _profile_keys(wh: Warehouse) -> DataFrame:
    """Compute referential integrity metrics for the fact table and SCD Type 2 metrics for the stock dimension."""
    counts_df = wh.facts.groupBy(*schemas.STOCK_KEYS).agg(F.count("*").alias("facts"))
    for schema in schemas.LOOKUP_TABLES:
        lookup_df = wh.table(schema.name).selectExpr(
            schema.key, f"true as has_{schema.key}"
        )
        counts_df = join_codes(counts_df, lookup_df, schema.key, "left")
    orphan_filters = {
        f"{key}_orphans": f"{key} is not null and has_{key} is null"
        for key in schemas.LOOKUP_KEYS
    }
    counts_df = counts_df.selectExpr(
        "*",
        *(f"if({cond}, facts, 0) as {name}" for name, cond in orphan_filters.items()),
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) as {name}" for name in ("facts", *orphan_filters)
    ]

    is_open_ended = f"effective_to = date'{dates.OPEN_END_DATE}'"
    stock_filters = {
        "stock_rows": "symbol is not null",
        "current_rows": "is_current",
        "open_current_rows": f"is_current and {is_open_ended}",
        "open_expired_rows": f"not is_current and {is_open_ended}",
        "stocks_without_sector": "symbol is not null and sector_key is null",
        "stocks_without_exchange": "symbol is not null and exchange_key is null",
    }
    # Facts with no matching stock fall into the null-symbol group.
    versions_df = wh.stocks.join(
        counts_df.groupBy("stock_key").agg(*map(F.expr, sum_exprs)), "stock_key", "full"
    )
    symbols_df = versions_df.groupBy("symbol").agg(
        *map(F.expr, sum_exprs),
        *(
            F.expr(f"count_if({cond}) as {name}")
            for name, cond in stock_filters.items()
        ),
    )
    return symbols_df.selectExpr(
        *sum_exprs,
        "count(symbol) as symbols",
        "count(symbol) filter (where facts > 0) as symbols_with_facts",
        "count(symbol) filter (where current_rows != 1) as symbols_not_current_once",
        "count(symbol) filter (where facts > 0 and current_rows = 0) as symbols_out_of_reports",
        "coalesce(sum(facts) filter (where symbol is null), 0) as stock_key_orphans",
        *(f"coalesce(sum({name}), 0) as {name}" for name in stock_filters),
    )


def _profile_version_overlaps(wh: Warehouse) -> DataFrame:
    """Count overlapping version pairs without a self-join, using a running total of the versions open at each start."""
    events_df = wh.stocks.filter("effective_from <= effective_to").selectExpr(
        "symbol",
        "stack(2, effective_from, 1, 0, effective_to, 0, 1) as (day, starts, ends)",
    )
    daily_df = events_df.groupBy("symbol", "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    open_count_expr = (
        "sum(starts - ends) over (partition by symbol order by day) - (starts - ends)"
    )
    pairs_df = daily_df.selectExpr(
        f"starts * ({open_count_expr}) + starts * (starts - 1) div 2 as pairs"
    )
    return pairs_df.selectExpr("coalesce(sum(pairs), 0) as overlapping_pairs")


@dataclass(frozen=True)
class Check:
    """A data quality check.

    ``observed`` is a SQL expression over the ``profile`` metrics and ``as_of``. ``passes`` is a SQL predicate that
    may also reference ``observed``.
    """

    group: str
    name: str
    profile: Callable[[Warehouse], DataFrame]
    observed: str
    passes: str = "observed = 0"


def standard_checks(row_target: int = TARGET_ROW_COUNT) -> list[Check]:
    """Return the 31 checks that run after every load, in report order."""
    calendar_days = (dates.CALENDAR_END - dates.CALENDAR_START).days + 1
    tiers = len(seeds.TIERS)
    span_expr = "datediff(last_day, first_day)"
    return [
        Check(
            "row_counts",
            "calendar_is_complete",
            _count_table_rows,
            "dim_date_rows",
            f"observed >= {calendar_days}",
        ),
        *(
            Check(
                "row_counts",
                f"{schema.name}_has_rows",
                _count_table_rows,
                f"{schema.name}_rows",
                "observed >= 1",
            )
            for schema in schemas.LOOKUP_TABLES
        ),
        Check(
            "row_counts",
            "dim_stock_has_rows",
            _profile_keys,
            "stock_rows",
            "observed >= 1",
        ),
        Check(
            "row_counts",
            "fact_stock_prices_has_rows",
            _profile_facts,
            "fact_rows",
            "observed >= 1",
        ),
        Check(
            "fact_volume",
            "facts_reach_row_target",
            _profile_facts,
            "fact_rows",
            f"observed >= {int(row_target)}",
        ),
        Check("orphans", "date_orphans", _profile_facts, "date_key_orphans"),
        Check("orphans", "stock_orphans", _profile_keys, "stock_key_orphans"),
        Check("orphans", "sector_orphans", _profile_keys, "sector_key_orphans"),
        Check("orphans", "country_orphans", _profile_keys, "country_key_orphans"),
        Check(
            "duplicates",
            "one_fact_per_stock_day",
            _profile_facts,
            "repeated_stock_days",
        ),
        *(
            Check("nulls", f"{name}_is_filled", _profile_facts, f"null_{name}")
            for name in schemas.REQUIRED_MEASURES
        ),
        Check(
            "business_rules", "high_is_at_least_low", _profile_facts, "high_below_low"
        ),
        Check("business_rules", "close_is_positive", _profile_facts, "unpriced_closes"),
        Check(
            "business_rules",
            "volume_is_not_negative",
            _profile_facts,
            "negative_volumes",
        ),
        Check(
            "business_rules",
            "open_high_low_are_positive",
            _profile_facts,
            "unpriced_others",
        ),
        Check(
            "date_coverage",
            "facts_span_three_years",
            _profile_facts,
            span_expr,
            f"observed >= {MIN_SPAN_DAYS}",
        ),
        Check(
            "date_coverage",
            "facts_span_several_days",
            _profile_facts,
            span_expr,
            "observed > 0",
        ),
        Check(
            "versions",
            "current_rows_match_symbols",
            _profile_keys,
            "current_rows",
            "observed = symbols",
        ),
        Check(
            "versions",
            "current_rows_are_open",
            _profile_keys,
            "open_current_rows",
            "observed = current_rows",
        ),
        Check(
            "versions", "expired_rows_are_closed", _profile_keys, "open_expired_rows"
        ),
        Check(
            "symbol_coverage",
            "symbols_have_facts",
            _profile_keys,
            "symbols_with_facts",
            "observed > 0",
        ),
        Check(
            "completeness", "stocks_have_sector", _profile_keys, "stocks_without_sector"
        ),
        Check(
            "completeness",
            "stocks_have_exchange",
            _profile_keys,
            "stocks_without_exchange",
        ),
        Check(
            "completeness",
            "all_tiers_exist",
            _count_table_rows,
            "dim_market_cap_tier_rows",
            f"observed >= {tiers}",
        ),
    ]


def strict_checks() -> list[Check]:
    """Return checks for issues the standard checks can miss because they compare totals or skip a foreign key."""
    return [
        Check(
            "strict",
            "recent_data",
            _profile_facts,
            "datediff(as_of, last_day)",
            f"observed <= {RECENT_DAYS}",
        ),
        Check("strict", "one_current_row", _profile_keys, "symbols_not_current_once"),
        Check("strict", "no_overlap", _profile_version_overlaps, "overlapping_pairs"),
        Check(
            "strict",
            "facts_have_current_stock",
            _profile_keys,
            "symbols_out_of_reports",
        ),
        Check("strict", "exchange_orphans", _profile_keys, "exchange_key_orphans"),
        Check("strict", "tier_orphans", _profile_keys, "cap_tier_key_orphans"),
    ]


def run_checks(wh: Warehouse, checks: Sequence[Check], as_of: date) -> DataFrame:
    """Return one row per check, in order, with ``check_no``, ``check_name``, ``observed`` and ``passed``."""
    profile_dfs = [
        profile(wh) for profile in dict.fromkeys(check.profile for check in checks)
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        profile_dfs,
    )
    metrics_df = union_df.selectExpr(
        f"date'{as_of}' as as_of", *(f"max({col}) as {col}" for col in union_df.columns)
    )
    numbered_checks = list(enumerate(checks, start=1))
    stack_args = ", ".join(
        f"{number}, '{check.name}', bigint({check.observed})"
        for number, check in numbered_checks
    )
    when_clauses = " ".join(
        f"when {number} then {check.passes}" for number, check in numbered_checks
    )
    return metrics_df.selectExpr(
        "*", f"stack({len(checks)}, {stack_args}) as (check_no, check_name, observed)"
    ).selectExpr(
        "check_no",
        "check_name",
        "observed",
        f"(case check_no {when_clauses} end) is true as passed",
    )


def verification_report(
    wh: Warehouse,
    as_of: date,
    strict: bool = False,
    groups: Iterable[str] | None = None,
) -> DataFrame:
    """Run the standard checks, then the strict checks if ``strict`` is set, optionally filtered to ``groups``."""
    checks = standard_checks() + (strict_checks() if strict else [])
    if groups is not None:
        selected_groups = set(groups)
        if unknown_groups := selected_groups - {check.group for check in checks}:
            raise ValueError(f"no such check groups: {sorted(unknown_groups)}")
        checks = [check for check in checks if check.group in selected_groups]
    return run_checks(wh, checks, as_of)


def verification_summary(report_df: DataFrame) -> DataFrame:
    """Summarize a report in one row: passed, failed and total counts, and the names of the failed checks."""
    failed_names_expr = "array_sort(collect_list(if(passed, null, struct(check_no, check_name)))).check_name"
    return report_df.selectExpr(
        "count_if(passed) as passed",
        "count_if(not passed) as failed",
        "count(*) as total",
        f"array_join({failed_names_expr}, ', ') as failures",
    )

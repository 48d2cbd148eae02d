"""Operational reports for use before and after maintenance: table sizes, coverage, statistics and the run log."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import schemas
from closebell.functions import dates, exact
from closebell.operators.skew import join_codes
from closebell.operators.upkeep import (
    CLEANUP_INTERVAL_RUNS,
    RETENTION_YEARS,
    expired_facts,
    filter_facts_by_date_range,
    get_retention_cutoff,
)
from closebell.operators.versions import with_sector_name
from closebell.reports import measures as m
from closebell.reports.measures import CLOSE, RETURN, VOLUME, Measures
from closebell.reports.sketches import distinct_sketch
from closebell.reports.star import get_dated_facts
from closebell.schemas import TableSchema
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse

WARNING_MB = 500
CRITICAL_MB = 1000
MEGABYTE = 1 << 20

STORED_TABLES = tuple(schema.name for schema in (*schemas.STAR_TABLES, schemas.RUN_LOG))


def storage_report(
    store: Store,
    table_names: Iterable[str] = STORED_TABLES,
    warn_mb: float = WARNING_MB,
    critical_mb: float = CRITICAL_MB,
) -> DataFrame:
    """Report row count and data file size per table, largest first, and rate the total healthy, warning or critical."""

    def get_table_metrics(table_name: str) -> DataFrame:
        row_count_df = store.read(table_name).selectExpr(
            f"'{table_name}' as table_name", "count(*) as rows", "0L as bytes"
        )
        return row_count_df.union(
            store.files(store.table(table_name)).selectExpr(
                f"'{table_name}'", "0L", "length"
            )
        )

    status_expr = f"""
        case when total >= {int(critical_mb * MEGABYTE)} then 'critical'
             when total >= {int(warn_mb * MEGABYTE)} then 'warning'
             else 'healthy' end"""
    return (
        reduce(
            DataFrame.union,
            (
                get_table_metrics(table_name)
                for table_name in table_names
                if table_name in store.tables
            ),
        )
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"), F.sum("bytes").alias("size_bytes"))
        .selectExpr("*", "sum(size_bytes) over () as total")
        .selectExpr(
            "*",
            f"{exact.round_to_scale(f'total / {MEGABYTE}BD', 1)} as total_size_mb",
            f"{status_expr} as status",
        )
        .drop("total")
        .orderBy(F.desc("size_bytes"), "table_name")
    )


def obsolete_file_summary(store: Store) -> DataFrame:
    """Return the count and total size of files superseded by deletes and rewrites, which use storage until removed."""
    return store.superseded_files().selectExpr(
        "count(*) as files", "coalesce(sum(length), 0) as size_bytes"
    )


def run_log_summary(
    wh: Warehouse, cleanup_interval: int = CLEANUP_INTERVAL_RUNS
) -> DataFrame:
    """Summarize the run log in one row: run and cleanup counts, last run time, and runs until the next cleanup."""
    # Casting to string drops trailing fractional zeros, hence the padding; date_format would use the session time zone.
    last_run_expr = (
        "rpad(string(max(run_at)), if(contains(string(max(run_at)), '.'), 26, 19), '0')"
    )
    return wh.run_log.selectExpr(
        "count(*) as total_runs",
        "count_if(cleanup_ran) as cleanup_runs",
        f"coalesce({last_run_expr}, 'Never') as last_run",
        f"int(pmod(-count(*), {int(cleanup_interval)})) as runs_until_cleanup",
    )


def storage_monitor(store: Store) -> DataFrame:
    """Build the dashboard's storage tile: total size, human-readable and in megabytes, plus :func:`run_log_summary`."""
    # Switch to the next unit once the value reaches 10240.
    unit_cases = " ".join(
        f"when bytes < {10240 * 1024**power} then concat(bigint(round(bytes / {1024**power})), ' {unit}')"
        for power, unit in enumerate(("bytes", "kB", "MB", "GB", "TB", "PB"))
    )
    run_summary_df = run_log_summary(Warehouse.of(store))
    return run_summary_df.withColumn(
        "bytes", storage_report(store).agg(F.sum("size_bytes")).scalar()
    ).selectExpr(
        f"case {unit_cases} end as db_size",
        f"{exact.round_to_scale(f'bytes / {MEGABYTE}BD', 1)} as size_mb",
        *run_summary_df.columns,
    )


def fact_coverage(wh: Warehouse) -> DataFrame:
    """Summarize facts with valid calendar dates in one row: row count, date range and number of distinct days."""
    daily_counts_df = (
        filter_facts_by_date_range(wh.facts)
        .groupBy("date_key")
        .count()
        .withColumn("day", dates.date_key_to_date())
    )
    return daily_counts_df.selectExpr(
        "coalesce(sum(count), 0) as dated_rows",
        "min(day) as oldest_date",
        "max(day) as newest_date",
        "count(*) as distinct_days",
    )


def company_overview(wh: Warehouse) -> DataFrame:
    """List each current stock version with its classification and fact coverage, for sanity-checking a new load."""
    measures = Measures(
        fact_rows=m.rows(),
        first_date=m.min_or_max("min", "full_date"),
        last_date=m.min_or_max("max", "full_date"),
        avg_daily_return_pct=m.mean(RETURN, 4),
    )
    return (
        with_sector_name(wh.current_stocks, wh.sectors)
        .transform(
            join_codes,
            wh.exchanges.select("exchange_key", "exchange_code"),
            "exchange_key",
            "left",
        )
        .join(measures.by(get_dated_facts(wh), "stock_key"), "stock_key", "left")
        .fillna({"fact_rows": 0})
        .select(
            "symbol",
            "company_name",
            "sector_name",
            "exchange_code",
            "market_cap_tier",
            *measures.names,
        )
    )


def retention_preview(
    wh: Warehouse, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Return one row with the inclusive retention cutoff date and the number of facts that would be deleted."""
    cutoff = get_retention_cutoff(as_of, years)
    expired_df = expired_facts(wh.facts, as_of, years)
    return expired_df.selectExpr(
        f"date'{cutoff}' as cutoff_date", "count(*) as rows_to_delete"
    )


def yearly_deletion_counts(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count deleted and remaining facts per year. Facts without a valid calendar date have a null year."""

    def count_facts_by_day(wh: Warehouse, count_col: str) -> DataFrame:
        daily_counts_df = (
            wh.facts.groupBy("date_key")
            .count()
            .withColumn(
                "day", F.when(dates.is_date_key_in_range(), dates.date_key_to_date())
            )
        )
        return daily_counts_df.selectExpr(
            "year(day) as year", "day", f"count as {count_col}"
        )

    return (
        count_facts_by_day(before, "had")
        .drop("day")
        .unionByName(count_facts_by_day(after, "has"), allowMissingColumns=True)
        .groupBy("year")
        .agg(
            F.expr("sum(had) as rows_before"),
            F.expr("sum(had) - coalesce(sum(has), 0) as rows_deleted"),
            F.expr("coalesce(sum(has), 0) as remaining_rows"),
            F.expr("min(day) as oldest_date"),
            F.expr("max(day) as newest_date"),
        )
    )


def yearly_control_totals(wh: Warehouse) -> DataFrame:
    """Compute counts and exact sums per ``date_key`` year, including invalid dates. Table rewrites must preserve them."""
    measures = Measures(
        row_count=m.rows(),
        stock_count=m.Measure("count(*)"),
        first_date_key=m.min_or_max("min", "date_key"),
        last_date_key=m.min_or_max("max", "date_key"),
        total_volume=m.total(VOLUME, 0),
        total_close=m.total(CLOSE, 4),
    )
    per_stock_df = measures.partial(
        wh.facts.withColumn("year", F.expr(dates.YEAR)), "year", "stock_key"
    )
    return per_stock_df.groupBy("year").agg(*measures.final)


def control_totals(wh: Warehouse) -> DataFrame:
    """Compute one row of counts and exact sums over all facts. Table rewrites must preserve them."""
    measures = Measures(
        row_count=m.rows(),
        stock_days=m.Measure("count(*)"),
        total_volume=m.total(VOLUME, 0),
        total_close=m.total(CLOSE, 4),
    )
    return measures.partial(wh.facts, *schemas.STOCK_DAY_KEYS).agg(*measures.final)


def table_statistics(
    wh: Warehouse, tables: Sequence[TableSchema] = schemas.STAR_TABLES
) -> DataFrame:
    """Profile each column in one pass per table: row count, null count, approximate distinct count and numeric range."""
    sketch_dfs = (
        compute_column_sketches(wh.table(schema.name), schema) for schema in tables
    )
    return add_distinct_estimates(reduce(DataFrame.union, sketch_dfs))


def compute_column_sketches(
    df: DataFrame, schema: TableSchema, *keys: str
) -> DataFrame:
    """Compute :func:`table_statistics` for each group in ``df``, with a mergeable HLL ``sketch`` of distinct values."""

    def build_column_stats_sql(name: str, data_type: str) -> str:
        is_numeric = data_type.endswith("int") or data_type.startswith("decimal")
        min_expr, max_expr = (
            exact.round_to_scale(f"{agg_func}({name})" if is_numeric else "null", 4, 28)
            for agg_func in ("min", "max")
        )
        return f"'{name}', count(*), count(*) - count({name}), {distinct_sketch(name, data_type)}, {min_expr}, {max_expr}"

    stack_args = ", ".join(
        build_column_stats_sql(name, data_type)
        for name, data_type in schema.columns.items()
    )
    output_cols = "column_name, row_count, null_count, sketch, min_value, max_value"
    stats_df = df.groupBy(*keys).agg(
        F.expr(f"stack({len(schema.columns)}, {stack_args}) as ({output_cols})")
    )
    return stats_df.selectExpr(f"'{schema.name}' as table_name", "*")


def add_distinct_estimates(sketches_df: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with its ``distinct_estimate``."""
    estimates_df = sketches_df.withColumn("sketch", F.hll_sketch_estimate("sketch"))
    return estimates_df.withColumnRenamed("sketch", "distinct_estimate")

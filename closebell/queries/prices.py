"""Batch and streaming loads of quote downloads and raw price rows into the fact table."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.operators import facts, staging
from closebell.plans import facts as fact_jobs
from closebell.plans import live_tables, onboarding, quarantine, runs, summaries
from closebell.plans import staging as staging_jobs
from closebell.queries import DEFAULT_AS_OF
from closebell.reports import audits
from closebell.reports.housekeeping import company_overview
from closebell.reports.summaries import SECTOR_DAILY
from closebell.schemas import FACTS, PRICE_LINES
from closebell.sources import scratch
from closebell.sources.literals import create_literal_df
from closebell.sources.store import Store, Table
from closebell.sources.warehouse import Warehouse
from closebell.streaming import bars
from closebell.streaming.batches import stream_table


def stage_prices(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the staged price files from the quote downloads, and return the staged bars."""
    store = Store.working_copy(spark, folder, target)
    staging_jobs.stage_prices(
        store, staging.explode_quotes(store.read(schemas.QUOTE_FEED.name))
    )
    return staging_jobs.read_staged(store, schemas.STAGED_PRICES)


def unpivot_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide downloads (one quote column per ticker) into one bar per input row and traded ticker."""
    wide_df = spark.read.option("mergeSchema", True).parquet(
        f"{folder}/{schemas.WIDE_QUOTE_FEED}.parquet"
    )
    quotes_df = staging.normalize_quotes(staging.unpivot_quotes([wide_df]))
    return quotes_df.select("download_id", "symbol", "date", *staging.QUOTE_FIELDS)


def staging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of the raw price rows before a load."""
    return staging.staging_summary(Store(spark, folder).read(PRICE_LINES.name))


def rejected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw price rows that fail validation, each with its rejection reason."""
    warehouse = Warehouse.open(spark, folder)
    validated_df = facts.validate_bars(
        warehouse.table(PRICE_LINES.name), warehouse.stocks
    )
    return facts.get_rejected_bars(validated_df).select(
        "line_id", "symbol", "date", "reason"
    )


def unknown_symbol_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the symbols that a load skips because they have no current version, with skipped row counts."""
    store = Store.working_copy(spark, folder, target)
    return onboarding.report_unknown_symbols(store, store.read(PRICE_LINES.name))


def onboard_new_symbols(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Add unknown symbols that have company metadata, append their bars, and summarize the new facts per symbol."""
    store = Store.working_copy(spark, folder, target)
    return onboarding.onboard_new_symbols(
        store, store.read(PRICE_LINES.name), store.read(schemas.COMPANY_LINES.name)
    )


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unresolved quarantined rows that are now loadable, and the rest by rejection reason."""
    warehouse = Warehouse.open(spark, folder)
    return audits.quarantine_backlog(
        warehouse.table(schemas.QUARANTINE_ARCHIVE.name), warehouse.stocks
    )


def retry_quarantine(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the quarantined rows that now pass validation, and return every quarantine row with its status.

    The status is ``loaded`` (with the new fact's columns), ``resolved_earlier``, or the current rejection reason.
    """
    store = Store.working_copy(spark, folder, target)
    quarantine.retry_quarantine(store, as_of, schemas.QUARANTINE_ARCHIVE)
    return quarantine.outcomes(store, schemas.QUARANTINE_ARCHIVE).select(
        *(
            "line_id",
            "status",
            "resolved_on",
            "price_key",
            "date_key",
            "stock_key",
            "sector_key",
        ),
        *("close_price", "volume", "daily_return_pct"),
    )


def write_off_quarantine(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Resolve unrecoverable rows quarantined over 90 days ago, and return every quarantine row with its status.

    The status is ``written_off`` (with the validation error in ``reason``), ``resolved_earlier`` or ``open``.
    """
    store = Store.working_copy(spark, folder, target)
    quarantine.write_off_quarantine(store, as_of, quarantine=schemas.QUARANTINE_ARCHIVE)
    quarantine_df = schemas.QUARANTINE.conform(store.read(schemas.QUARANTINE_ARCHIVE))
    status_expr = f"""
        case when resolved_on is null then 'open'
             when resolved_on = date'{as_of}' and reason is not null and price_key is null then 'written_off'
             else 'resolved_earlier' end"""
    return quarantine_df.selectExpr(
        "line_id", f"{status_expr} as status", "reason", "resolved_on"
    )


def load_facts(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the facts with the valid rows of the price CSV files, and return each fact with its ``line_id``."""
    store = Store.working_copy(spark, folder, target)
    fact_jobs.reload_facts(
        store, staging_jobs.restore_delivery(store, PRICE_LINES), as_of
    )
    return _read_facts_with_line_ids(store)


def load_facts_all_or_nothing(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the facts only if no row violates a constraint, and return a one-row load report."""
    store = Store.working_copy(spark, folder, target)
    report = fact_jobs.reload_facts(
        store, store.read(PRICE_LINES.name), as_of, all_or_nothing=True
    )
    schema = """status string, rows_read bigint, rows_skipped bigint, rows_violating bigint, unknown_dates bigint,
        unknown_symbols bigint, rows_inserted bigint, rows_stored bigint, target_met boolean"""
    return create_literal_df(spark, schema, [asdict(report)])


def upsert_bars(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the raw price rows into the fact table, and return every fact with its merge action."""
    store = Store.working_copy(spark, folder, target)
    return fact_jobs.upsert_bars(store, store.read(PRICE_LINES.name)).selectExpr(
        "if(action = 'inserted', null, price_key) as old_price_key",
        "date_key",
        "stock_key",
        "sector_key",
        "close_price",
        "adj_close_price",
        "volume",
        "daily_return_pct",
        "action",
    )


def refresh_changed_months(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the raw price rows to the fact table, and return the stored monthly bars that changed."""
    store = Store.working_copy(spark, folder, target)
    return summaries.append_bars(store, store.read(PRICE_LINES.name)).selectExpr(
        "stock_key",
        "year",
        "month",
        "trading_days",
        "new_bars",
        "first_open.value as month_open",
        "month_high",
        "month_low",
        "last_close.value as month_close",
        "total_volume",
    )


def rekey_facts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update each fact's foreign keys to its symbol's current version, and return the facts that changed."""
    rekeyed_df = fact_jobs.rekey_facts(Store.working_copy(spark, folder, target))
    return rekeyed_df.select(
        "price_key", "date_key", "old_stock_key", *schemas.STOCK_KEYS
    )


def rebuild_warehouse(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build a new warehouse from the two vendor feeds, and return each company with its fact count and date range."""
    feed_store = Store(spark, folder)
    store = Store(spark, target or scratch.new_folder(spark, "store"))
    runs.rebuild_warehouse(
        store,
        feed_store.read(schemas.QUOTE_FEED.name),
        feed_store.read(schemas.PROFILE_FEED.name),
        as_of,
    )
    return company_overview(Warehouse.of(store))


def daily_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the daily reload from the quote downloads, and return the key metrics of the refreshed sector summary."""
    store = Store.working_copy(spark, folder, target)
    runs.daily_refresh(store, store.read(schemas.QUOTE_FEED.name), as_of)
    return store.read(SECTOR_DAILY).select(
        "full_date",
        "sector_name",
        "num_stocks",
        "avg_close",
        "total_volume_millions",
        "avg_daily_return_pct",
    )


def stream_ingest_bars(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream the raw price rows into an initially empty fact table, and return each fact with its ``line_id``."""
    store = Store.working_copy(spark, folder, target)
    if store.is_new:
        store.commit(Table(FACTS.name, f"{FACTS.ddl}, line_id bigint"))
    bars.ingest_bars(store, stream_table(spark, folder, PRICE_LINES))
    return _read_facts_with_line_ids(store)


def stream_latest_bars(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream the raw price rows into a table holding the latest version of each bar, and return it."""
    return live_tables.LATEST_BARS.read(
        _run_streaming_job(spark, folder, target, bars.track_latest_bars)
    )


def stream_sector_daily(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream the raw price rows into daily sector aggregates that reflect corrections, and return them."""
    return live_tables.sector_daily(
        _run_streaming_job(spark, folder, target, bars.track_sector_daily)
    )


def stream_quality_counters(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream the raw price rows into counts of invalid, missing and late values per landing date, and return them."""
    return live_tables.QUALITY_COUNTERS.read(
        _run_streaming_job(spark, folder, target, bars.count_quality)
    )


def stream_volume_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream the raw price rows and return one alert per stock and date with volume above 500 million shares."""
    return live_tables.VOLUME_ALERTS.read(
        _run_streaming_job(spark, folder, target, bars.raise_volume_alerts)
    )


def _run_streaming_job(
    spark: SparkSession,
    folder: str,
    target: str | None,
    job: Callable[[Store, DataFrame], None],
) -> Store:
    store = Store.working_copy(spark, folder, target)
    job(store, stream_table(spark, folder, PRICE_LINES))
    return store


def _read_facts_with_line_ids(store: Store) -> DataFrame:
    return store.read(FACTS).select(
        "line_id", "price_key", "date_key", *schemas.STOCK_KEYS, *schemas.MEASURES
    )

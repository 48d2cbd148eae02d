"""Streaming jobs that load price records into facts, latest bars, daily sector aggregates, quality counters and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import cells, dates
from closebell.operators import facts
from closebell.operators.skew import get_first_per_key, get_last_per_key
from closebell.operators.versions import get_current_versions, with_sector_name
from closebell.plans.concurrency import run_concurrently
from closebell.plans.facts import append_facts, prepare_incremental_load
from closebell.plans.live_tables import (
    LATEST_BARS,
    QUALITY_COUNTERS,
    SECTOR_BARS,
    SECTOR_SUMS,
    VOLUME_ALERTS,
)
from closebell.reports.audits import build_price_error_conditions
from closebell.reports.studies import SPIKE_VOLUME
from closebell.schemas import SECTORS, STOCKS
from closebell.sources.scratch import materialize
from closebell.sources.store import Change, Store
from closebell.streaming.batches import process_available

_NUMERIC_COLUMNS = ("open", "high", "low", "close", "daily_return_pct")
_LINE_ERROR_CONDITIONS = {
    **build_price_error_conditions(*_NUMERIC_COLUMNS),
    "bad_dates": "date_key is null",
    "late_rows": "date_key is not null and bar_date < landing_date",
}


def ingest_bars(store: Store, lines: DataFrame) -> None:
    """Append valid records to the fact table and quarantine the rest.

    Apart from surrogate keys, the result matches a single batch load of all records. Batches never read existing facts.
    """
    process_available(
        store,
        "ingest_bars",
        lines,
        lambda batch_df: append_facts(
            store, *prepare_incremental_load(store, batch_df)
        ),
    )


def track_latest_bars(store: Store, lines: DataFrame) -> None:
    """Upsert the latest record with a valid close price per symbol and day, and count how often each bar was received.

    Batches do not read existing data. Query the result with ``LATEST_BARS.read``.
    """

    def upsert_batch(batch_df: DataFrame) -> Change:
        typed_df = facts.coerce_measures(batch_df, ["close_price", "volume"])
        bars_df = typed_df.dropna(subset=["symbol", "date_key", "close_price"])
        updates_df = LATEST_BARS.combined(
            bars_df.selectExpr("*", "full_date as bar_date", "1L as times_seen")
        )
        return Change([LATEST_BARS.upsert(store, updates_df)])

    process_available(store, "latest_bars", lines, upsert_batch)


def track_sector_daily(store: Store, lines: DataFrame) -> None:
    """Incrementally maintain weekday aggregates per sector, using the latest valid record per symbol and day.

    The aggregates are additive. Each batch retracts the contributions of the bars it replaces and adds the new ones,
    so the full history is never recomputed. Query the result with ``live_tables.sector_daily``.
    """
    keys = SECTOR_BARS.schema.natural_key
    measure_exprs = {
        "num_stocks": "1L",
        "total_volume": "cast(volume as decimal(19,0))",
        "return_count": "bigint(daily_return_pct is not null)",
        "return_sum": "coalesce(daily_return_pct, 0)",
        "positive_stocks": "if(daily_return_pct > 0, 1L, 0L)",
        "negative_stocks": "if(daily_return_pct < 0, 1L, 0L)",
    }

    def compute_deltas(bars_df: DataFrame, sign: str) -> DataFrame:
        dated_df = bars_df.dropna(subset="sector_name").withColumn(
            "full_date", dates.date_key_to_date()
        )
        signed_exprs = (
            f"{sign}{expr} as {name}" for name, expr in measure_exprs.items()
        )
        return dated_df.selectExpr("full_date", "sector_name", *signed_exprs)

    def update_aggregates(batch_df: DataFrame) -> Change:
        bars_df = facts.get_accepted_bars(
            facts.validate_bars(batch_df, store.read(STOCKS.name))
        )
        latest_df = get_last_per_key(
            bars_df.select(
                *keys, "line_id", "sector_key", "volume", "daily_return_pct"
            ),
            keys,
            "line_id",
        )
        enriched_df = with_sector_name(
            latest_df.filter(dates.is_weekday(dates.date_key_to_date())),
            store.read(SECTORS.name),
        )
        updates_df = materialize(SECTOR_BARS.schema.conform(enriched_df))
        existing_df = materialize(SECTOR_BARS.read(store, updates_df))
        merged_df = SECTOR_BARS.combined(existing_df.unionByName(updates_df))
        deltas_df = SECTOR_SUMS.combined(
            compute_deltas(merged_df, "+").union(compute_deltas(existing_df, "-"))
        )
        updated_tables = run_concurrently(
            store.spark,
            lambda: SECTOR_BARS.upsert(store, updates_df),
            lambda: SECTOR_SUMS.upsert(store, deltas_df),
        )
        return Change(updated_tables)

    process_available(store, "live_sector_daily", lines, update_aggregates)


def count_quality(store: Store, lines: DataFrame) -> None:
    """Count invalid, missing and late values per landing date. ``QUALITY_COUNTERS.read`` sums the per-batch counts."""

    def count_errors(batch_df: DataFrame) -> Change:
        typed_df = cells.select_without_inlining(
            batch_df,
            "date(landed_at) as landing_date",
            f"{cells.parse_iso_date('date')} as bar_date",
            *(
                f"{cells.parse_double(cells.extract_numeric_string(name))} as {name}"
                for name in _NUMERIC_COLUMNS
            ),
        )
        error_counts = (
            F.expr(f"count_if({condition}) as `{name}`")
            for name, condition in _LINE_ERROR_CONDITIONS.items()
        )
        by_landing_date = typed_df.withColumn(
            "date_key", dates.date_col_to_key("bar_date")
        ).groupBy("landing_date")
        return Change(
            [
                QUALITY_COUNTERS.upsert(
                    store,
                    by_landing_date.agg(
                        F.count("*").alias("total_rows"), *error_counts
                    ),
                )
            ]
        )

    process_available(store, QUALITY_COUNTERS.schema.name, lines, count_errors)


def raise_volume_alerts(
    store: Store, lines: DataFrame, threshold: int = SPIKE_VOLUME
) -> None:
    """Append one alert per known stock and day, for the first record whose volume exceeds ``threshold``.

    Records must arrive in ``line_id`` order. Later duplicates and corrections neither repeat nor retract an alert.
    Each batch reads only the existing alerts for its own dates. Query all alerts with ``VOLUME_ALERTS.read``.
    """
    keys = list(VOLUME_ALERTS.schema.natural_key)

    def write_new_alerts(batch_df: DataFrame) -> Change:
        spikes_df = facts.coerce_measures(batch_df, ["volume"]).filter(
            f"date_key is not null and volume > {int(threshold)}"
        )
        first_spikes_df = get_first_per_key(
            spikes_df.selectExpr(
                "symbol", "full_date as bar_date", "line_id", "volume"
            ),
            keys,
            "line_id",
        )
        company_names_df = get_current_versions(store.read(STOCKS.name)).select(
            "symbol", "company_name"
        )
        alerts_df = materialize(first_spikes_df.join(company_names_df, "symbol"))
        return Change(
            [
                VOLUME_ALERTS.upsert(
                    store,
                    alerts_df.join(
                        VOLUME_ALERTS.read(store, alerts_df), keys, "left_anti"
                    ),
                )
            ]
        )

    process_available(store, VOLUME_ALERTS.schema.name, lines, write_new_alerts)

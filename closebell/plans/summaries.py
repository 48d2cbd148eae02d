"""Refresh the stored summaries from the fact table, either in full or incrementally as new bars arrive."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from closebell.functions import dates
from closebell.operators import facts
from closebell.operators.layout import compute_row_group_size
from closebell.plans.concurrency import run_concurrently
from closebell.plans.facts import (
    append_facts,
    malformed_records,
    prepare_incremental_load,
)
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.reports import monthly_bars, sketches
from closebell.reports.summaries import SUMMARY_SORT_COLUMNS, SUMMARIES
from closebell.schemas import FACTS
from closebell.sources.scratch import materialize
from closebell.sources.store import Store, Table
from closebell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MONTHLY_BARS = "stock_monthly_bars"
SYMBOL_SKETCHES = "sector_monthly_symbols"


@dataclass(frozen=True)
class SummaryStatus:
    """Result of a summary refresh. ``populated`` means the new data is readable; on ``error``, the old data still is."""

    summary_name: str
    populated: bool
    row_count: int | None = None
    error: str | None = None


def refresh_summaries(
    store: Store, summaries: Mapping[str, Callable[[Warehouse], DataFrame]] = SUMMARIES
) -> list[SummaryStatus]:
    """Recompute the summaries from a single warehouse snapshot and register them as SQL views.

    A summary that fails is reported and keeps its previous data; the others are still replaced.
    """
    wh = Warehouse.of(store)

    def try_refresh_summary(name: str) -> tuple[Table | None, SummaryStatus]:
        try:
            table = _write_summary(store, name, summaries[name](wh))
            return table, SummaryStatus(name, True, store.read(table).count())
        except Exception as error:
            log.exception("summary %s could not be refreshed", name)
            return None, SummaryStatus(name, False, error=str(error))

    results = run_concurrently(
        store.spark, *(partial(try_refresh_summary, name) for name in summaries)
    )
    tables = [table for table, _ in results if table]
    store.commit(*tables)
    Warehouse.of(store).create_views(table.name for table in tables)
    statuses = [status for _, status in results]
    log.info("refreshed summaries: %s", statuses)
    return statuses


def refresh_all_summaries(store: Store) -> None:
    """Run :func:`refresh_summaries` and raise if any summary failed, after committing the successful ones."""
    if failed := [
        status for status in refresh_summaries(store) if not status.populated
    ]:
        raise RuntimeError(f"summaries failed; run again to retry them: {failed}")


def refresh_symbol_sketches(store: Store) -> DataFrame:
    """Write and return one sketch of the traded symbols per sector and month."""
    store.commit(
        store.write(
            SYMBOL_SKETCHES, sketches.monthly_symbol_sketches(Warehouse.of(store))
        )
    )
    return store.read(SYMBOL_SKETCHES)


@followed_by_sql_tables
def append_bars(store: Store, lines: DataFrame) -> DataFrame:
    """Append the valid price records to the fact table and merge them into the stored monthly bars, in one commit.

    The merge doesn't rescan existing facts unless the monthly bars are missing or another job has changed the facts
    since they were built. Returns the stock-months that received bars, with the count in ``new_bars``.
    """
    (batch, max_key), monthly_table = run_concurrently(
        store.spark,
        lambda: prepare_incremental_load(store, lines),
        lambda: _refresh_monthly_bars(store, store.table(FACTS)),
    )
    new_facts_df = facts.build_facts(
        batch.accepted, dates.utc_now(), batch.key_offset(max_key)
    )

    def upsert_monthly_bars() -> tuple[Table, Table]:
        updates_df = materialize(monthly_bars.aggregate_monthly_bars(new_facts_df))
        join_keys = list(monthly_bars.KEYS)
        affected, unaffected = store.split(
            monthly_table, lambda df: df.join(updates_df, join_keys, "left_semi")
        )
        return unaffected, _write_monthly_bars(
            store, monthly_bars.merge(store.read(affected), updates_df)
        )

    append_result, malformed_tables, (unaffected, rewritten) = run_concurrently(
        store.spark,
        lambda: append_facts(store, batch, max_key),
        lambda: malformed_records(store, batch),
        upsert_monthly_bars,
    )
    fact_table, quarantine_table = append_result.tables
    marks = {**append_result.marks, MONTHLY_BARS: fact_table.fingerprint}
    store.commit(
        fact_table,
        quarantine_table,
        *malformed_tables,
        unaffected.plus(rewritten),
        marks=marks,
    )
    return store.read(rewritten).filter("new_bars > 0")


def _write_summary(store: Store, name: str, df: DataFrame) -> Table:
    if name not in SUMMARY_SORT_COLUMNS:
        return store.write(name, df)
    df = materialize(df)
    return store.write(
        name,
        df.orderBy(*SUMMARY_SORT_COLUMNS[name]),
        group_rows=compute_row_group_size(df.count()),
    )


def _refresh_monthly_bars(store: Store, fact_table: Table) -> Table:
    if store.mark(MONTHLY_BARS) == fact_table.fingerprint:
        return store.table(MONTHLY_BARS)
    log.info("building %s from all facts", MONTHLY_BARS)
    return _write_monthly_bars(
        store, monthly_bars.aggregate_monthly_bars(store.read(fact_table))
    )


def _write_monthly_bars(store: Store, monthly_df: DataFrame) -> Table:
    return store.write(MONTHLY_BARS, monthly_df.orderBy("year", "month", "stock_key"))

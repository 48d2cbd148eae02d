"""Jobs that load bars into the fact table: full reload, append, upsert and re-keying."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from closebell.functions import dates
from closebell.operators import facts, upkeep
from closebell.operators.key_filter import KeyFilter
from closebell.operators.staging import TARGET_ROW_COUNT
from closebell.plans.concurrency import run_concurrently
from closebell.plans.delivery import Delivery, check_delivery
from closebell.plans.fact_files import MaxKeys, get_max_keys, rewrite_facts, write_facts
from closebell.plans.quarantine import extend_quarantine
from closebell.plans.screening import quarantine_malformed
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.schemas import (
    FACTS,
    QUARANTINE,
    RUN_LOG,
    STOCK_DAY_KEYS,
    STOCKS,
    UNKNOWN_SYMBOLS,
)
from closebell.sources.literals import create_literal_df
from closebell.sources.scratch import materialize, write_scratch_table
from closebell.sources.store import Change, Store, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a full reload. Skipped rows have an unknown date or symbol; violating rows fail a column constraint.

    Malformed rows, whose fields don't line up with the columns, are included in ``rows_violating``. ``rows_stored``
    is the table's row count before retention removed ``rows_expired``. The unknown symbols themselves are listed in
    the ``unknown_symbols`` table.
    """

    status: str
    rows_read: int
    rows_skipped: int
    rows_violating: int
    unknown_dates: int
    unknown_symbols: int
    rows_inserted: int
    rows_stored: int
    target_met: bool
    cleanup_ran: bool
    rows_expired: int = 0
    rows_malformed: int = 0


@followed_by_sql_tables
def reload_facts(
    store: Store,
    lines: DataFrame,
    as_of: date,
    all_or_nothing: bool = False,
    cleanup_every: int | None = upkeep.CLEANUP_INTERVAL_RUNS,
    marks: Mapping[str, object] | None = None,
) -> LoadReport:
    """Overwrite the fact table with the valid price rows, quarantine the rest and log the run, in a single commit.

    The table is always written compacted and clustered. A run whose number is a multiple of ``cleanup_every`` also
    applies retention. With ``all_or_nothing``, any constraint violation fails the load: the facts and run log are
    left unchanged, and the rejected rows are added to the quarantine to show what needs fixing. ``marks`` are
    committed only if the load succeeds.

    The input is read once, and the valid rows twice more: to sample file boundaries and to write the files.
    """
    now = dates.utc_now()
    stocks_df = store.read(STOCKS.name)
    delivery, (run_count, last_run_id) = run_concurrently(
        store.spark,
        lambda: check_delivery(lines, stocks_df, upkeep.get_retention_cutoff(as_of)),
        store.read(RUN_LOG).selectExpr("count(*)", "coalesce(max(id), 0)").first,
    )
    failed = all_or_nothing and delivery.rows_violating > 0
    should_clean_up = (
        not failed
        and cleanup_every is not None
        and (run_count + 1) % cleanup_every == 0
    )
    if failed:
        write_actions = [lambda: extend_quarantine(store, delivery, loaded=False)]
    else:
        facts_df = facts.build_facts(delivery.accepted, now)
        retained_df = (
            upkeep.retained_facts(facts_df, as_of) if should_clean_up else facts_df
        )
        write_actions = [
            lambda: write_facts(store, retained_df, figures=delivery.layout_figures),
            lambda: store.write(
                QUARANTINE.name,
                facts.quarantined_bars(delivery.rejected, delivery.id, now),
            ),
            lambda: log_run(
                store, last_run_id + 1, now, delivery.rows_accepted, should_clean_up
            ),
        ]
    *written_tables, malformed_tables, unknown_counts = run_concurrently(
        store.spark,
        *write_actions,
        lambda: store.write(
            UNKNOWN_SYMBOLS.name, facts.unknown_symbols(delivery.rejected, stocks_df)
        ),
        lambda: malformed_records(store, delivery),
        facts.count_unknown_keys(delivery.rejected).first,
    )
    max_keys = MaxKeys(delivery.last_line, delivery.highest_stock_key)
    store.commit(
        *written_tables,
        *malformed_tables,
        marks=None if failed else {**(marks or {}), **max_keys.mark(written_tables[0])},
    )

    rows_stored = store.read(FACTS.name).count() if failed else delivery.rows_accepted
    report = LoadReport(
        status="failed" if failed else "loaded",
        rows_read=delivery.rows_read,
        rows_skipped=delivery.rows_skipped,
        rows_violating=delivery.rows_violating,
        **unknown_counts.asDict(),
        rows_inserted=0 if failed else delivery.rows_accepted,
        rows_stored=rows_stored,
        target_met=rows_stored >= TARGET_ROW_COUNT,
        cleanup_ran=should_clean_up,
        rows_expired=delivery.rows_expired if should_clean_up else 0,
        rows_malformed=delivery.rows_malformed,
    )
    log.log(
        logging.ERROR if failed else logging.INFO,
        "fact load: %s; rejects are in %s",
        report,
        QUARANTINE.name,
    )
    return report


@followed_by_sql_tables
def upsert_bars(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert new, late-arriving and corrected bars, rewriting only the files that contain a matching stock-day.

    Returns all facts after the upsert, each with the ``action`` applied to it. Upserting the same rows again changes
    no values. Only facts that may match an incoming bar are shuffled; the rest are copied directly to the new files.
    """
    now = dates.utc_now()
    delivery, max_keys = prepare_incremental_load(store, lines)
    latest_bars_df = write_scratch_table(
        facts.latest_bars(delivery.accepted), "latest-bars"
    )
    key_filter = KeyFilter.of(latest_bars_df, STOCK_DAY_KEYS)
    touched_files, untouched_files = store.split(
        store.table(FACTS),
        lambda stored_df: facts.filter_facts_by_stock_days(
            key_filter.candidates(
                upkeep.filter_to_incoming_dates(stored_df, latest_bars_df, "date_key")
            ),
            latest_bars_df,
        ),
    )

    def insert_missing_facts() -> Table:
        missing_df = facts.build_missing_facts(
            store.read(touched_files),
            latest_bars_df,
            delivery.key_offset(max_keys),
            now,
            key_filter,
        )
        return write_facts(store, missing_df, figures=delivery.layout_figures)

    rewritten_files, inserted_files, quarantine_table, malformed_tables = (
        run_concurrently(
            store.spark,
            lambda: rewrite_facts(
                store,
                touched_files,
                lambda stored_df: facts.update_matched_facts(
                    stored_df, latest_bars_df, now, key_filter
                ),
            ),
            insert_missing_facts,
            lambda: extend_quarantine(store, delivery),
            lambda: malformed_records(store, delivery),
        )
    )
    merged_table = untouched_files.plus(rewritten_files, inserted_files)
    store.commit(
        merged_table,
        quarantine_table,
        *malformed_tables,
        marks=delivery.keys_after(max_keys).mark(merged_table),
    )
    log.info("merged bars into the facts, rewriting %d files", len(touched_files.paths))
    return (
        FACTS.conform(store.read(rewritten_files), "action")
        .union(FACTS.conform(store.read(inserted_files), "'inserted'"))
        .union(FACTS.conform(store.read(untouched_files), "'kept'"))
    )


@followed_by_sql_tables
def rekey_facts(store: Store) -> DataFrame:
    """Re-key facts to their symbol's current version, so that reports include a changed company's full history.

    Only files that contain an affected fact are rewritten. Rows are not redistributed across files, so consider
    reclustering the table after re-keying many facts. Returns the re-keyed facts with their ``old_stock_key``.
    """
    now = dates.utc_now()
    targets_df = materialize(facts.get_rekey_targets(store.read(STOCKS.name)))

    def filter_rekeyed(df: DataFrame) -> DataFrame:
        return df.dropna(subset="old_stock_key")

    touched_files, untouched_files = store.split(
        store.table(FACTS.name),
        lambda stored_df: filter_rekeyed(facts.rekey(stored_df, targets_df, now)),
    )
    rewritten_files = rewrite_facts(
        store, touched_files, lambda stored_df: facts.rekey(stored_df, targets_df, now)
    )
    store.commit(untouched_files.plus(rewritten_files))
    log.info("re-keyed facts, rewriting %d files", len(touched_files.paths))
    return filter_rekeyed(store.read(rewritten_files))


def prepare_incremental_load(
    store: Store, lines: DataFrame
) -> tuple[Delivery, MaxKeys]:
    """Validate the input rows and get the current maximum keys, without scanning the fact table."""
    return tuple(
        run_concurrently(
            store.spark,
            lambda: check_delivery(lines, store.read(STOCKS.name)),
            lambda: get_max_keys(store),
        )
    )


def append_facts(
    store: Store,
    delivery: Delivery,
    max_keys: MaxKeys,
    pending_condition: str = "false",
) -> Change:
    """Append a delivery's accepted rows to the facts, keyed in order after ``max_keys``, and quarantine the rest.

    The returned change lists the fact table first, then the quarantine. ``pending_condition`` is passed to
    :func:`extend_quarantine` as ``waiting``.
    """
    new_facts_df = facts.build_facts(
        delivery.accepted, dates.utc_now(), delivery.key_offset(max_keys)
    )
    fact_table, quarantine_table = run_concurrently(
        store.spark,
        lambda: store.appended(
            write_facts(store, new_facts_df, figures=delivery.layout_figures)
        ),
        lambda: extend_quarantine(store, delivery, waiting=pending_condition),
    )
    return Change(
        [fact_table, quarantine_table], delivery.keys_after(max_keys).mark(fact_table)
    )


def malformed_records(store: Store, delivery: Delivery) -> list[Table]:
    """Call :func:`quarantine_malformed` only if the delivery has malformed rows, which avoids an unnecessary scan."""
    return (
        quarantine_malformed(store, delivery.rejected)
        if delivery.rows_malformed
        else []
    )


def log_run(
    store: Store, run_id: int, run_at: datetime, rows_inserted: int, cleanup_ran: bool
) -> Table:
    """Append an entry to the run log, for the caller to commit."""
    entry = {
        "id": run_id,
        "run_at": run_at,
        "rows_inserted": rows_inserted,
        "cleanup_ran": cleanup_ran,
    }
    return store.appended(
        store.write(RUN_LOG.name, create_literal_df(store.spark, RUN_LOG.ddl, [entry]))
    )

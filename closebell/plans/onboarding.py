"""Onboard new symbols and backfill the bars that loads skipped because the symbol was not in the stock dimension."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators import facts, versions
from closebell.operators.dimensions import resolve_company_keys
from closebell.operators.keys import get_max_key
from closebell.plans.concurrency import run_concurrently
from closebell.plans.delivery import check_delivery
from closebell.plans.dimensions import extend_lookups
from closebell.plans.facts import append_facts, prepare_incremental_load
from closebell.plans.screening import quarantine_malformed, filter_well_formed
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.reports import measures as m
from closebell.reports.star import with_date_parts
from closebell.schemas import FACTS, STOCKS, UNKNOWN_SYMBOLS
from closebell.sources.scratch import materialize
from closebell.sources.store import Store, Table
from closebell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_unknown_symbols(store: Store, price_lines: DataFrame) -> DataFrame:
    """Write and return the unknown symbols whose bars a load would skip. A full reload writes the same table."""
    stocks_df = store.read(STOCKS.name)
    store.commit(
        store.write(
            UNKNOWN_SYMBOLS.name,
            facts.unknown_symbols(facts.coerce_measures(price_lines), stocks_df),
        )
    )
    return store.read(UNKNOWN_SYMBOLS)


@followed_by_sql_tables
def onboard_new_symbols(
    store: Store, price_lines: DataFrame, company_lines: DataFrame
) -> DataFrame:
    """Add the companies that have pending bars and append those bars, in a single commit and without a full reload.

    A line is pending if its date is valid and its symbol has no current version. Pending lines that still can't be
    loaded are quarantined. The same commit resolves the recovered lines that earlier loads quarantined, and removes
    the added symbols from the unknown symbols table. Returns each added symbol with a summary of its new facts;
    a rerun adds nothing.
    """
    delivery, max_keys = prepare_incremental_load(store, price_lines)
    is_pending = f"reason = '{facts.UNKNOWN_SYMBOL}' and symbol is not null"
    pending_df = delivery.rejected.filter(is_pending)
    symbols_df = pending_df.select("symbol").distinct()
    *lookups, new_stocks = _write_companies(
        store, filter_well_formed(company_lines), symbols_df, max_keys.stock_key
    )

    revalidated = replace(
        check_delivery(
            facts.get_rejected_bars(pending_df).drop("reason"), store.read(new_stocks)
        ),
        id=delivery.id,
    )
    still_unknown_df = store.read(UNKNOWN_SYMBOLS).join(
        store.read(new_stocks), "symbol", "left_anti"
    )
    append_result, unknown_tables, malformed_tables = run_concurrently(
        store.spark,
        lambda: append_facts(store, revalidated, max_keys, is_pending),
        lambda: (
            [store.write(UNKNOWN_SYMBOLS.name, still_unknown_df)]
            if UNKNOWN_SYMBOLS.name in store.tables
            else []
        ),
        lambda: quarantine_malformed(store, delivery.rejected, company_lines),
    )
    store.commit(
        *lookups,
        store.appended(new_stocks),
        *append_result.tables,
        *unknown_tables,
        *malformed_tables,
        marks=append_result.marks,
    )
    log.info(
        "added %d symbols and recovered %d facts",
        store.read(new_stocks).count(),
        revalidated.rows_accepted,
    )
    return _summarize_new_facts(
        store, store.read(new_stocks), max_keys.price_key, revalidated.rejected
    )


def _write_companies(
    store: Store,
    company_lines: DataFrame,
    symbols_df: DataFrame,
    max_fact_stock_key: int,
) -> list[Table]:
    """Write the extended lookup tables, then an initial version for each given symbol that has a company line."""
    now = dates.utc_now()
    stocks_df = store.read(STOCKS.name)
    companies_df = materialize(
        versions.get_latest_snapshots(company_lines).join(
            symbols_df, "symbol", "left_semi"
        )
    )
    lookups = extend_lookups(
        store, company_lines.join(companies_df, "row_id", "left_semi"), now
    )
    warehouse = Warehouse.of(store, *lookups)
    new_versions_df = resolve_company_keys(
        versions.build_versions_from_snapshots(
            companies_df, stocks_df, warehouse.sectors
        ),
        warehouse,
    )
    # Start above the fact table's max stock key too, so that orphaned facts never join to a new company.
    keyed_df = versions.with_stock_keys(
        new_versions_df,
        F.greatest(get_max_key(stocks_df, "stock_key"), F.lit(max_fact_stock_key)),
    )
    return [*lookups, store.write(STOCKS.name, versions.to_stock_rows(keyed_df, now))]


def _summarize_new_facts(
    store: Store,
    new_stocks_df: DataFrame,
    previous_max_key: int,
    rejected_df: DataFrame,
) -> DataFrame:
    measures = m.Measures(
        fact_rows=m.rows(),
        first_date=m.min_or_max("min", "full_date"),
        last_date=m.min_or_max("max", "full_date"),
        total_volume=m.total(m.VOLUME, 0),
    )
    fact_summary_df = measures.by(
        with_date_parts(
            store.read(FACTS).filter(F.col("price_key") > previous_max_key)
        ),
        "stock_key",
    )
    rejected_counts_df = rejected_df.groupBy("stock_key").agg(
        F.count("*").alias("rejected_lines")
    )
    return (
        versions.with_sector_name(new_stocks_df, Warehouse.of(store).sectors)
        .join(fact_summary_df, "stock_key", "left")
        .join(rejected_counts_df, "stock_key", "left")
        .fillna({"fact_rows": 0, "rejected_lines": 0})
        .select(
            "symbol",
            "stock_key",
            "company_name",
            "sector_name",
            *measures.names,
            "rejected_lines",
        )
    )

"""Maintain the SCD Type 2 stock dimension from company snapshots that may arrive out of order."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators import versions
from closebell.operators.dimensions import resolve_company_keys
from closebell.operators.keys import get_max_key
from closebell.operators.skew import get_first_per_key
from closebell.plans.concurrency import run_concurrently
from closebell.plans.dimensions import extend_lookups
from closebell.schemas import STOCKS, TableSchema
from closebell.sources.scratch import materialize
from closebell.sources.store import Change, Store, Table
from closebell.sources.warehouse import Warehouse
from closebell.streaming.batches import process_available

log = logging.getLogger(__name__)

BASELINE = "dim_stock_baseline"
SNAPSHOTS = "company_snapshots"
ISSUED_KEYS = TableSchema(
    "issued_stock_keys",
    {"stock_key": "bigint", "symbol": "string", "effective_from": "date"},
    natural_key=("symbol", "effective_from"),
)


@dataclass(frozen=True)
class _StreamState:
    """The baseline dimension, all snapshots received since, and all surrogate keys the stream has issued."""

    baseline: Table
    snapshots: Table
    issued: Table


def track_company_versions(store: Store, lines: DataFrame) -> None:
    """Update the stock dimension so that after each batch it matches a full replay of all snapshots received so far.

    A late-arriving record can change every later version of its company, so the history of each symbol in a batch is
    rebuilt from the baseline and its snapshots; other symbols are unchanged. A version keeps its surrogate key as
    long as its effective date stays the same, and the keys of removed versions are never reassigned to others.

    If another job has added versions in the meantime, the current dimension becomes the new baseline.
    """
    process_available(
        store,
        "company_versions",
        lines,
        lambda batch_df: Change(_apply_batch(store, materialize(batch_df))),
    )


def _apply_batch(store: Store, lines: DataFrame) -> list[Table]:
    now = dates.utc_now()
    lookups, new_snapshots = run_concurrently(
        store.spark,
        lambda: extend_lookups(store, lines, now),
        lambda: store.write(SNAPSHOTS, versions.company_snapshots(lines)),
    )
    state = _build_stream_state(store, new_snapshots)
    symbols_df = store.read(new_snapshots).select("symbol")
    new_versions_df, (affected, unaffected) = run_concurrently(
        store.spark,
        lambda: materialize(
            _replay_snapshots(store, state, symbols_df, Warehouse.of(store, *lookups))
        ),
        lambda: store.split(
            store.table(STOCKS.name), lambda df: _filter_by_symbols(df, symbols_df)
        ),
    )
    stocks_df = _replace_symbol_versions(
        store.read(affected),
        store.read(state.baseline),
        symbols_df,
        new_versions_df,
        now,
    )
    rewritten, new_keys = run_concurrently(
        store.spark,
        lambda: store.write(STOCKS.name, stocks_df),
        lambda: store.write(
            ISSUED_KEYS.name,
            ISSUED_KEYS.conform(new_versions_df.filter("earlier_key is null")),
        ),
    )
    return [
        *lookups,
        unaffected.plus(rewritten),
        state.baseline,
        state.snapshots,
        state.issued.plus(new_keys),
    ]


def _build_stream_state(store: Store, new_snapshots: Table) -> _StreamState:
    issued_keys = store.table(ISSUED_KEYS)
    if BASELINE in store.tables:
        known_keys_df = (
            store.read(BASELINE)
            .select("stock_key")
            .union(store.read(issued_keys).select("stock_key"))
        )
        if (
            store.read(STOCKS.name)
            .join(known_keys_df, "stock_key", "left_anti")
            .isEmpty()
        ):
            return _StreamState(
                store.table(BASELINE), store.appended(new_snapshots), issued_keys
            )
        log.warning(
            "another job has added stock versions; lines older than those can no longer be placed"
        )
    return _StreamState(
        replace(store.table(STOCKS.name), name=BASELINE), new_snapshots, issued_keys
    )


def _replay_snapshots(
    store: Store, state: _StreamState, symbols_df: DataFrame, wh: Warehouse
) -> DataFrame:
    """Return the versions that the given symbols' snapshots add to the baseline.

    ``earlier_key`` holds the surrogate key previously issued for a version, if any.
    """
    baseline_df = store.read(state.baseline)
    issued_keys_df = store.read(state.issued)
    snapshots_df = get_first_per_key(
        _filter_by_symbols(store.read(state.snapshots), symbols_df),
        ["symbol", "snapshot_date"],
        "row_id",
    )
    new_versions_df = resolve_company_keys(
        versions.build_versions_from_snapshots(
            snapshots_df, _filter_by_symbols(baseline_df, symbols_df), wh.sectors
        ),
        wh,
    )
    max_key = get_max_key(
        baseline_df.select("stock_key").union(issued_keys_df.select("stock_key")),
        "stock_key",
    )
    previous_keys_df = issued_keys_df.join(
        baseline_df, "stock_key", "left_anti"
    ).withColumnRenamed("stock_key", "earlier_key")
    return (
        versions.with_stock_keys(new_versions_df, max_key)
        .join(previous_keys_df, list(ISSUED_KEYS.natural_key), "left")
        .withColumn("stock_key", F.coalesce("earlier_key", "stock_key"))
    )


def _replace_symbol_versions(
    existing_df: DataFrame,
    baseline_df: DataFrame,
    symbols_df: DataFrame,
    new_versions_df: DataFrame,
    now: datetime,
) -> DataFrame:
    """Replace the given symbols' rows in ``existing_df`` with their baseline rows merged with ``new_versions_df``."""
    unchanged_df = existing_df.join(symbols_df, "symbol", "left_anti")
    return versions.merge_versions(
        _filter_by_symbols(baseline_df, symbols_df), new_versions_df, now
    ).unionByName(unchanged_df)


def _filter_by_symbols(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    return df.join(symbols_df, "symbol", "left_semi")

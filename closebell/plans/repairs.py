"""Recover bars from the malformed price records that batch loads and streams have quarantined.

Repairs are insert-only: a repaired line is loaded only if no version of its symbol has a fact on that date. A repair
therefore never overwrites a valid record that the vendor resent, is idempotent, and restores the repaired rows that a
full reload dropped. The job needs no state of its own for this, and does not modify the malformed records.
"""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators import facts, repair, upkeep
from closebell.operators.key_filter import KeyFilter
from closebell.operators.ordering import with_global_row_number
from closebell.operators.skew import join_lookup, repartition_if_small
from closebell.plans.concurrency import run_concurrently
from closebell.plans.delivery import check_delivery
from closebell.plans.fact_files import get_max_keys, write_facts
from closebell.plans.screening import SOURCE_NAMES
from closebell.plans.sql_tables import followed_by_sql_tables
from closebell.schemas import (
    FACTS,
    MALFORMED_RECORDS,
    MEASURES,
    PRICE_LINES,
    RECORD_REPAIRS,
    STOCK_DAY_KEYS,
    STOCK_KEYS,
    STOCKS,
)
from closebell.sources.scratch import write_scratch_table
from closebell.sources.store import Store

log = logging.getLogger(__name__)

LOADED = "loaded"
UNREPAIRED = "unrepaired"

_SORT_COLUMNS = ("record_id", "file", "line_number", "line_text")
_FACT_KEYS = ("line_id", *STOCK_KEYS)


@followed_by_sql_tables
def repair_records(
    store: Store, as_of: date, retain_years: int = upkeep.RETENTION_YEARS
) -> Counter[str]:
    """Append the recoverable bars to the fact table and return the line count per status.

    The ``record_repairs`` table is overwritten in the same commit and lists every line with its ``status``. The status
    is ``unrepaired`` if the repair failed, or the rejection reason if the line fails the usual load validation.
    Otherwise it is the first of these that applies:

    - ``expired``: it is outside the retention period.
    - ``already_stored``: its symbol already has a fact on that date.
    - ``conflicting``: the repaired lines for that symbol and date differ, and the correct one can't be determined.
    - ``repeated``: it duplicates a line with a lower ``record_id``, which is loaded instead.
    - ``loaded``: it was appended with the reported ``price_key``.
    """
    malformed_df = store.read(MALFORMED_RECORDS).filter(
        F.col("source") == SOURCE_NAMES[PRICE_LINES.key]
    )
    repaired_df = write_scratch_table(
        repair.repair_lines(repartition_if_small(malformed_df, "record_id")), "repairs"
    )
    lines_df = with_global_row_number(repaired_df, _SORT_COLUMNS, "line_id")
    passthrough_columns = [*_SORT_COLUMNS, "repair"]
    delivery, max_keys = run_concurrently(
        store.spark,
        lambda: check_delivery(
            lines_df, store.read(STOCKS.name), keep=passthrough_columns, profiled=False
        ),
        lambda: get_max_keys(store),
    )
    classified_df = _with_load_status(store, delivery.accepted, as_of, retain_years)
    is_loaded = F.col("status") == LOADED
    key_offset = delivery.key_offset(max_keys)
    rejection_status = F.when(
        F.col("repair").isin(repair.AMBIGUOUS, repair.UNCONFIRMED), UNREPAIRED
    ).otherwise(F.col("reason"))
    accepted_df = classified_df.withColumn(
        "price_key", F.when(is_loaded, F.col("line_id") + key_offset)
    )
    rejected_df = delivery.rejected.withColumn("status", rejection_status)
    # Include the fact keys in the report files so that one write serves both the report and the fact load.
    results_df = RECORD_REPAIRS.conform(accepted_df, *_FACT_KEYS).union(
        RECORD_REPAIRS.conform(rejected_df, *_FACT_KEYS)
    )
    results_table = store.write(RECORD_REPAIRS.name, results_df)
    new_facts = write_facts(
        store,
        facts.build_facts(
            store.read(results_table).filter(is_loaded), dates.utc_now(), key_offset
        ),
    )
    report_table = replace(results_table, ddl=RECORD_REPAIRS.ddl)
    status_counts = Counter(
        dict(store.read(report_table).groupBy("status").count().collect())
    )
    updated_facts = store.appended(
        new_facts if status_counts[LOADED] else replace(new_facts, paths=())
    )
    store.commit(
        updated_facts,
        report_table,
        marks=(
            delivery.keys_after(max_keys) if status_counts[LOADED] else max_keys
        ).mark(updated_facts),
    )
    log.info(
        "repair of malformed price records: %s; see table %s",
        dict(status_counts),
        RECORD_REPAIRS.name,
    )
    return status_counts


def _with_load_status(
    store: Store, bars_df: DataFrame, as_of: date, retain_years: int
) -> DataFrame:
    """Add a ``status`` column to the accepted bars. Each stock-day is checked once, regardless of its line count."""
    measures = F.struct(*MEASURES)
    stock_days_df = bars_df.groupBy(*STOCK_DAY_KEYS).agg(
        F.min("line_id").alias("first_line"),
        F.min(measures).eqNullSafe(F.max(measures)).alias("agreed"),
    )
    stock_days_df = write_scratch_table(stock_days_df, "repaired-days")
    flagged_days_df = stock_days_df.join(
        _get_existing_stock_days(store, stock_days_df).withColumn(
            "is_stored", F.lit(True)
        ),
        list(STOCK_DAY_KEYS),
        "left",
    )
    status = (
        F.when(upkeep.is_expired(as_of, retain_years), "expired")
        .when(F.col("is_stored"), "already_stored")
        .when(~F.col("agreed"), "conflicting")
        .when(F.col("line_id") > F.col("first_line"), "repeated")
        .otherwise(LOADED)
    )
    return join_lookup(
        bars_df,
        write_scratch_table(flagged_days_df, "days"),
        STOCK_DAY_KEYS,
        row_id="line_id",
    ).withColumn("status", status)


def _get_existing_stock_days(store: Store, stock_days_df: DataFrame) -> DataFrame:
    """Return stock-days, keyed by current version, for which any version of the same symbol has a fact.

    The result includes every match in ``stock_days_df`` and may include other stock-days. Only the requested dates
    are read, and a key pre-filter keeps most facts of other stocks out of the shuffle.
    """
    key_mapping_df = facts.get_rekey_targets(store.read(STOCKS.name)).select(
        "stock_key", "_stock_key"
    )
    lookup_keys_df = stock_days_df.selectExpr(
        "stock_key as _stock_key", "date_key"
    ).join(key_mapping_df, "_stock_key")
    fact_keys_df = upkeep.filter_to_incoming_dates(
        store.read(FACTS), stock_days_df, "date_key"
    ).select(*STOCK_DAY_KEYS)
    existing_df = (
        KeyFilter.of(lookup_keys_df, STOCK_DAY_KEYS).candidates(fact_keys_df).distinct()
    )
    return (
        existing_df.join(key_mapping_df, "stock_key")
        .selectExpr("_stock_key as stock_key", "date_key")
        .distinct()
    )

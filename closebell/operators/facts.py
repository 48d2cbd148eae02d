"""Transform price lines into fact rows: type casting, validation, key lookup, upserts and re-keying."""

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import cells, dates
from closebell.operators.key_filter import KeyFilter
from closebell.operators.skew import (
    can_broadcast,
    join_lookup,
    get_last_per_key,
    repartition_if_small,
)
from closebell.operators.versions import get_current_versions
from closebell.schemas import (
    FACTS,
    MEASURE_COLUMN_MAP,
    MEASURES,
    QUARANTINE,
    REQUIRED_MEASURES,
    STAGED_PRICES,
    STOCK_DAY_KEYS,
    STOCK_KEYS,
)
from closebell.sources.csv_files import MALFORMED

# Rejection reasons for well-formed lines, in evaluation order. The first two mean the line is out of scope for this
# warehouse; the others mean it violates a fact table constraint.
UNKNOWN_DATE = "unknown_date"
UNKNOWN_SYMBOL = "unknown_symbol"
MISSING_MEASURE = "missing_measure"
OVERFLOW = "overflow"
SKIP_REASONS = (UNKNOWN_DATE, UNKNOWN_SYMBOL)


def coerce_measures(
    lines_df: DataFrame, measures: Collection[str] = MEASURES
) -> DataFrame:
    """Cast price lines to the fact table's types. Input columns may be strings or already dates and doubles.

    Returns the trimmed ``symbol``, ``full_date``, ``date_key`` (null outside the calendar) and the ``measures``, with
    volume truncated to whole shares and the rest rounded to four decimals. Missing, NaN and unparseable measures become
    null. So do values too large for their column, which also set ``overflows``. Columns outside the staged price schema
    are passed through.
    """
    column_types = dict(lines_df.dtypes)
    passthrough_cols = [
        name for name in lines_df.columns if name not in STAGED_PRICES.columns
    ]
    measure_exprs = {
        measure: _build_measure_expressions(
            source_col, column_types.get(source_col), measure
        )
        for source_col, measure in MEASURE_COLUMN_MAP.items()
        if measure in measures
    }
    string_cols = [
        source_col
        for source_col, measure in MEASURE_COLUMN_MAP.items()
        if measure in measure_exprs and column_types.get(source_col) == "string"
    ]
    extracted_df = cells.select_without_inlining(
        lines_df.withColumn("_plain", F.expr(cells.all_plain_numeric(string_cols))),
        *passthrough_cols,
        f"{cells.text('symbol')} as symbol",
        f"{cells.parse_iso_date('date') if column_types['date'] == 'string' else 'date'} as full_date",
        *(f"{exprs.number} as {measure}" for measure, exprs in measure_exprs.items()),
    )
    typed_df = cells.select_without_inlining(
        extracted_df.withColumn("date_key", dates.date_col_to_key("full_date")),
        *passthrough_cols,
        "symbol",
        "full_date",
        "date_key",
        *(f"{exprs.value} as {measure}" for measure, exprs in measure_exprs.items()),
        f"{' + '.join(f'if({exprs.is_number}, 1, 0)' for exprs in measure_exprs.values())} as _numbers",
    )
    non_null_count_sql = " + ".join(
        f"int({measure} is not null)" for measure in measure_exprs
    )
    return typed_df.selectExpr(
        "* except (_numbers)", f"_numbers > {non_null_count_sql} as overflows"
    )


def validate_bars(
    lines_df: DataFrame, stocks_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast each line, look up its symbol's current version, and set a rejection ``reason`` if it can't be loaded.

    Rejected lines retain their raw values in ``cells``. Implausible values, such as a high below the low, are not
    rejected: the quality checks report those. A line flagged ``malformed`` by the CSV reader gets that as its reason
    and retains the flag. The columns in ``keep`` are passed through.
    """
    has_malformed_col = MALFORMED in lines_df.columns
    passthrough_cols = ["line_id", *keep, *[MALFORMED] * has_malformed_col]
    raw_values_sql = ", ".join(
        f"cast({name if name in lines_df.columns else 'null'} as string) as {name}"
        for name in STAGED_PRICES.columns
    )
    measure_cols = [name for name in lines_df.columns if name in MEASURE_COLUMN_MAP]
    trimmed_df = repartition_if_small(lines_df, "line_id").selectExpr(
        "*", f"{cells.trim_whitespace('symbol')} as _symbol"
    )
    lookup_df = (
        get_current_versions(stocks_df)
        .filter("symbol != ''")
        .selectExpr("symbol as _symbol", *STOCK_KEYS)
    )
    keyed_df = coerce_measures(
        join_lookup(
            trimmed_df, lookup_df, ["_symbol"], "left", row_id="line_id"
        ).selectExpr(
            *passthrough_cols,
            *STOCK_KEYS,
            f"struct({raw_values_sql}) as cells",
            "_symbol as symbol",
            "date",
            *measure_cols,
        )
    )
    reason_sql = _rejection_reason_sql("stock_key")
    reason_sql = (
        f"if({MALFORMED} is null, {reason_sql}, '{MALFORMED}')"
        if has_malformed_col
        else reason_sql
    )
    return keyed_df.selectExpr("*", f"{reason_sql} as reason").selectExpr(
        *passthrough_cols,
        "symbol",
        "date_key",
        *STOCK_KEYS,
        *MEASURES,
        "reason",
        "if(reason is null, null, cells) as cells",
    )


def with_permanent_error(lines_df: DataFrame) -> DataFrame:
    """Add a ``fault`` column to raw text lines, set if a line can never load regardless of which stocks are added.

    Uses the same reasons as :func:`validate_bars`, but only a blank symbol counts as unknown. No join is performed.
    """
    typed_df = coerce_measures(
        lines_df.select(F.struct("*").alias("_line"), *STAGED_PRICES.columns)
    )
    return typed_df.selectExpr("_line.*", f"{_rejection_reason_sql('symbol')} as fault")


def get_accepted_bars(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed :func:`validate_bars`, with their keys and measures."""
    return validated_df.filter("reason is null").drop("reason", "cells", MALFORMED)


def get_rejected_bars(validated_df: DataFrame) -> DataFrame:
    """Return the well-formed lines that failed :func:`validate_bars`, with their raw values and rejection reason."""
    return validated_df.filter(F.col("reason") != MALFORMED).select(
        "line_id", "cells.*", "reason"
    )


def quarantined_bars(
    validated_df: DataFrame, delivery_id: str, now: datetime
) -> DataFrame:
    """Convert the output of :func:`get_rejected_bars` to unresolved quarantine rows tagged with the delivery ID."""
    audit_cols = {
        "delivery_id": F.lit(delivery_id),
        "quarantined_at": dates.timestamp_literal(now),
    }
    return QUARANTINE.conform(get_rejected_bars(validated_df).withColumns(audit_cols))


def unknown_symbols(bars_df: DataFrame, stocks_df: DataFrame) -> DataFrame:
    """Summarize skipped lines for each symbol with no current version, counting only typed lines on calendar dates."""
    dated_df = bars_df.dropna(subset=["symbol", "date_key"]).withColumn(
        "day", dates.date_key_to_date()
    )
    symbol_stats_df = dated_df.groupBy("symbol").agg(
        F.count("*").alias("skipped_lines"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    known_df = stocks_df.groupBy("symbol").agg(
        F.bool_or("is_current").alias("is_current")
    )
    unknown_df = symbol_stats_df.join(known_df, "symbol", "left").filter(
        "is_current is not true"
    )
    return unknown_df.selectExpr(
        *symbol_stats_df.columns, "is_current is not null as has_versions"
    )


def build_facts(bars_df: DataFrame, now: datetime, key_offset: int = 0) -> DataFrame:
    """Convert accepted bars to fact rows, keeping duplicates and ``line_id``. ``price_key`` is ``line_id + key_offset``."""
    return to_fact_rows(
        bars_df.withColumn("price_key", F.col("line_id") + key_offset), now
    )


def to_fact_rows(bars_df: DataFrame, now: datetime) -> DataFrame:
    """Conform accepted bars that already have a ``price_key`` to the fact schema, with ``line_id`` appended."""
    timestamp = dates.timestamp_literal(now)
    return FACTS.conform(
        bars_df.withColumns({"created_at": timestamp, "updated_at": timestamp}),
        "line_id",
    )


def count_unknown_keys(validated_df: DataFrame) -> DataFrame:
    """Return one row with the counts of distinct unknown dates and symbols in the output of :func:`validate_bars`."""
    unknown_key_sql = f"case reason when '{UNKNOWN_DATE}' then cells.date when '{UNKNOWN_SYMBOL}' then cells.symbol end"
    unknown_keys_df = validated_df.selectExpr(
        "reason", f"{cells.text(unknown_key_sql)} as offender"
    ).distinct()
    return unknown_keys_df.selectExpr(
        *(
            f"count(offender) filter (where reason = '{reason}') as {reason}s"
            for reason in SKIP_REASONS
        )
    )


def latest_bars(bars_df: DataFrame) -> DataFrame:
    """Deduplicate to the last accepted line per stock and date, so that corrections supersede earlier lines."""
    return get_last_per_key(bars_df.drop("symbol"), STOCK_DAY_KEYS, "line_id")


def update_matched_facts(
    facts_df: DataFrame,
    latest_df: DataFrame,
    now: datetime,
    key_filter: KeyFilter | None = None,
) -> DataFrame:
    """Overwrite the measures of every fact that matches one of the :func:`latest_bars` on stock and date.

    ``action`` is ``updated``, ``unchanged`` (the matching bar is identical) or ``kept`` (no matching bar). If the bars
    are too large to broadcast, a ``key_filter`` on their stock-days keeps non-matching facts out of the shuffle.
    """
    if key_filter and not can_broadcast(latest_df):
        unmatched_df = key_filter.others(facts_df).withColumn("action", F.lit("kept"))
        return update_matched_facts(
            key_filter.candidates(facts_df), latest_df, now
        ).union(unmatched_df)
    timestamp = dates.timestamp_literal(now)
    measures_sql = f"struct({', '.join(MEASURES)})"
    incoming_df = latest_df.selectExpr(
        *STOCK_DAY_KEYS,
        "true as _has_bar",
        *(f"{name} as _{name}" for name in MEASURES),
    )
    action_sql = f"""
        case when _has_bar is null then 'kept'
             when {measures_sql} <=> struct({", ".join(f"_{name} as {name}" for name in MEASURES)}) then 'unchanged'
             else 'updated' end"""
    merged_df = (
        join_lookup(facts_df, incoming_df, STOCK_DAY_KEYS, "left", row_id="price_key")
        .selectExpr("*", f"{action_sql} as action")
        .withColumns(
            {
                **{name: F.expr(f"if(_has_bar, _{name}, {name})") for name in MEASURES},
                "updated_at": F.when(F.col("action") == "updated", timestamp).otherwise(
                    F.col("updated_at")
                ),
            }
        )
    )
    return merged_df.select(*facts_df.columns, "action")


def build_missing_facts(
    facts_df: DataFrame,
    latest_df: DataFrame,
    key_offset: int,
    now: datetime,
    key_filter: KeyFilter | None = None,
) -> DataFrame:
    """Build facts for the :func:`latest_bars` whose stock and date have no existing fact; see :func:`build_facts`.

    A ``key_filter`` on the bars' stock-days avoids the semi join that selects the facts to compare against.
    """
    existing_df = facts_df.select("price_key", *STOCK_DAY_KEYS)
    matched_df = (
        key_filter.candidates(existing_df)
        if key_filter
        else filter_facts_by_stock_days(existing_df, latest_df)
    )
    unmatched_df = latest_df.join(
        matched_df.select(*STOCK_DAY_KEYS).distinct(), list(STOCK_DAY_KEYS), "left_anti"
    )
    return build_facts(unmatched_df, now, key_offset)


def filter_facts_by_stock_days(
    facts_df: DataFrame, stock_days_df: DataFrame
) -> DataFrame:
    """Return the facts that match one of the distinct stock and date pairs in ``stock_days_df``."""
    return join_lookup(
        facts_df,
        stock_days_df.select(*STOCK_DAY_KEYS),
        STOCK_DAY_KEYS,
        "left_semi",
        row_id="price_key",
    )


def get_rekey_targets(stocks_df: DataFrame) -> DataFrame:
    """Map each stock version to the five dimension keys of its symbol's current version, if there is one."""
    targets_df = get_current_versions(stocks_df).selectExpr(
        "symbol", *(f"{key} as _{key}" for key in STOCK_KEYS)
    )
    return (
        stocks_df.select("stock_key", "symbol")
        .join(targets_df, "symbol")
        .drop("symbol")
    )


def rekey(facts_df: DataFrame, targets_df: DataFrame, now: datetime) -> DataFrame:
    """Update each fact's keys from :func:`get_rekey_targets`, as a reload would. Facts with no target are unchanged.

    ``old_stock_key`` is set on the facts that changed.
    """
    keys_differ_sql = " or ".join(f"not {key} <=> _{key}" for key in STOCK_KEYS)
    flagged_df = join_lookup(
        facts_df, targets_df, ["stock_key"], "left", row_id="price_key"
    ).selectExpr(
        "*",
        f"if(_stock_key is not null and ({keys_differ_sql}), stock_key, null) as old_stock_key",
    )
    needs_rekey = F.col("old_stock_key").isNotNull()
    updates = {key: F.col(f"_{key}") for key in STOCK_KEYS} | {
        "updated_at": dates.timestamp_literal(now)
    }
    rekeyed_df = flagged_df.withColumns(
        {
            name: F.when(needs_rekey, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return rekeyed_df.select(*facts_df.columns, "old_stock_key")


def _rejection_reason_sql(stock_col: str) -> str:
    """Build SQL for the rejection reason of a :func:`coerce_measures` row. A null ``stock_col`` means an unknown symbol."""
    return f"""
        case when date_key is null then '{UNKNOWN_DATE}'
             when {stock_col} is null then '{UNKNOWN_SYMBOL}'
             when {" or ".join(f"{measure} is null" for measure in REQUIRED_MEASURES)} then '{MISSING_MEASURE}'
             when overflows then '{OVERFLOW}' end"""


class _MeasureExpressions(NamedTuple):
    """SQL to extract, detect and cast a measure. The last two expect ``number`` to be aliased to the measure's name."""

    number: str
    is_number: str
    value: str


def _build_measure_expressions(
    source_col: str, source_type: str | None, measure: str
) -> _MeasureExpressions:
    fact_type = FACTS.columns[measure]
    if source_type == "string":
        value_sql = (
            cells.parse_bigint(measure)
            if fact_type == "bigint"
            else cells.parse_decimal(measure, fact_type)
        )
        return _MeasureExpressions(
            f"if(_plain, {source_col}, {cells.extract_numeric_string(source_col)})",
            f"{measure} != ''",
            value_sql,
        )
    # Casting exactly 2^63 to bigint yields the maximum value instead of overflowing, hence the explicit bound.
    value_sql = f"try_cast(if({measure} < pow(2, 63), {measure}, null) as {fact_type})"
    return _MeasureExpressions(
        f"nanvl(double({source_col if source_type else 'null'}), null)",
        f"{measure} is not null",
        value_sql,
    )

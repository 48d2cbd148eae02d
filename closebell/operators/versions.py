"""SCD Type 2 company history: each row of the stock dimension is valid for an inclusive date range.

Any number of dated changes is applied in one pass. Incoming rows are first deduplicated by symbol and date, so the
per-symbol windows contain at most one row per day, however often a company is repeated in the input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions import cells, dates
from closebell.operators.keys import assign_surrogate_keys, get_max_key
from closebell.operators.ordering import with_preceding_aggregates
from closebell.operators.skew import (
    get_first_per_key,
    join_codes,
    join_lookup,
    get_last_per_key,
)
from closebell.operators.staging import clean_companies
from closebell.schemas import STOCKS
from closebell.sources.scratch import materialize

# A company's first version is assumed to be effective from the start of the price history.
HISTORY_START = date(2021, 5, 6)

# Attributes that trigger a new version when they change, mapped to their change flag columns.
TRACKED_ATTRIBUTES = {
    "company_name": "name_changed",
    "sector": "sector_changed",
    "industry": "industry_changed",
    "market_cap_tier": "tier_changed",
}


def get_current_versions(stocks_df: DataFrame) -> DataFrame:
    """Return the version that loads use for each symbol: its current row with the highest key, if any."""
    return get_last_per_key(stocks_df.filter("is_current"), ["symbol"], "stock_key")


def with_sector_name(
    stocks_df: DataFrame, sectors_df: DataFrame, output_col: str = "sector_name"
) -> DataFrame:
    """Add the sector name for each row's ``sector_key``, or null if the key is null or unmatched."""
    return join_codes(
        stocks_df,
        sectors_df.selectExpr("sector_key", f"sector_name as {output_col}"),
        "sector_key",
        "left",
    )


def company_snapshots(raw_df: DataFrame) -> DataFrame:
    """Clean company rows and deduplicate them by symbol and ``snapshot_date``, keeping the first to arrive."""
    return get_first_per_key(
        clean_companies(raw_df, tier_stated_caps=True),
        ["symbol", "snapshot_date"],
        "row_id",
    )


def get_latest_snapshots(raw_df: DataFrame) -> DataFrame:
    """Clean company rows and return, for each symbol, the first row of its latest ``snapshot_date``."""
    cleaned_df = clean_companies(raw_df, tier_stated_caps=True)
    latest_row = F.min_by(
        F.struct(*cleaned_df.columns),
        F.expr("struct(-unix_date(snapshot_date), row_id)"),
    )
    return cleaned_df.groupBy("symbol").agg(latest_row.alias("line")).select("line.*")


def detect_changes(
    snapshots_df: DataFrame,
    stocks_df: DataFrame,
    sectors_df: DataFrame,
    tracked_attributes: Mapping[str, str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Label each snapshot ``new``, ``changed`` or ``unchanged`` against the current version and add change flags."""
    flag_exprs = [
        f"if(stock_key is null, null, not {name} <=> _stored.{name}) as {flag}"
        for name, flag in tracked_attributes.items()
    ]
    status_expr = f"""
        case when stock_key is null then 'new'
             when struct({", ".join(tracked_attributes)}) <=> _stored then 'unchanged'
             else 'changed' end"""
    joined_df = snapshots_df.join(
        _get_stored_version_state(stocks_df, sectors_df, tracked_attributes),
        "symbol",
        "left",
    )
    return joined_df.selectExpr(
        "snapshot_date", "symbol", "stock_key", f"{status_expr} as status", *flag_exprs
    )


def build_versions_from_snapshots(
    snapshots_df: DataFrame,
    stocks_df: DataFrame,
    sectors_df: DataFrame,
    tracked_attributes: Sequence[str] = tuple(TRACKED_ATTRIBUTES),
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Build new versions from snapshots in date order, with version numbers and effective dates but no keys yet.

    A symbol without a current row starts at version 1, effective from ``history_start``. After that, a snapshot is
    eligible only if it is dated after the current version's start, and creates a version only if a tracked attribute
    differs. Eligible snapshots have increasing dates, so comparing with the previous snapshot is equivalent to
    comparing with the version that was current at the time.
    """
    window_clause = "over (partition by symbol order by snapshot_date)"
    tracked_struct = f"struct({', '.join(tracked_attributes)})"
    eligible_df = (
        snapshots_df.join(
            _get_stored_version_state(stocks_df, sectors_df, tracked_attributes),
            "symbol",
            "left",
        )
        .selectExpr(
            "*", f"stock_key is null and row_number() {window_clause} = 1 as _is_first"
        )
        .filter(
            f"_is_first or snapshot_date > coalesce(_current_from, date'{history_start}')"
        )
    )
    changed_df = eligible_df.selectExpr(
        "*", f"coalesce(lag({tracked_struct}) {window_clause}, _stored) as _before"
    ).filter(f"_is_first or not {tracked_struct} <=> _before")
    version_offset_expr = (
        "if(stock_key is null, greatest(_highest_version, 1) - 1, _highest_version)"
    )
    return _with_end_dates(
        changed_df.selectExpr(
            *snapshots_df.columns,
            f"if(_is_first, 1, {version_offset_expr} + row_number() {window_clause}) as version",
            f"if(_is_first, date'{history_start}', snapshot_date) as effective_from",
        )
    )


def with_stock_keys(versions_df: DataFrame, max_key: Column) -> DataFrame:
    """Assign surrogate keys greater than ``max_key``, so that a symbol's later versions have higher keys."""
    return assign_surrogate_keys(
        versions_df, "stock_key", max_key, ["symbol"], ["effective_from"]
    )


def merge_versions(
    stocks_df: DataFrame,
    new_versions_df: DataFrame,
    now: datetime,
    succeeds: tuple[str, str] = ("symbol", "symbol"),
) -> DataFrame:
    """Add keyed versions to the dimension, closing each superseded current row the day before its successor starts.

    ``succeeds`` gives the join keys as a pair: a column of the new versions and the stored column it references.
    """
    new_key_col, stored_key_col = succeeds
    now_lit = dates.timestamp_literal(now)
    end_dates_df = new_versions_df.groupBy(
        F.col(new_key_col).alias(stored_key_col)
    ).agg(F.expr("date_sub(min(effective_from), 1) as _last_day"))
    is_superseded = F.expr("is_current and _last_day is not null")
    existing_df = stocks_df.join(end_dates_df, stored_key_col, "left").withColumns(
        {
            "effective_to": F.when(is_superseded, F.col("_last_day")).otherwise(
                F.col("effective_to")
            ),
            "is_current": F.expr("is_current and _last_day is null"),
            "updated_at": F.when(is_superseded, now_lit).otherwise(F.col("updated_at")),
        }
    )
    return STOCKS.conform(existing_df).unionByName(to_stock_rows(new_versions_df, now))


def to_stock_rows(new_versions_df: DataFrame, now: datetime) -> DataFrame:
    """Conform keyed versions to the dimension schema. An employee count that overflows its column becomes null."""
    now_lit = dates.timestamp_literal(now)
    employees = F.col("employees").try_cast(STOCKS.columns["employees"])
    return STOCKS.conform(
        new_versions_df.withColumns(
            {"created_at": now_lit, "updated_at": now_lit, "employees": employees}
        )
    )


@dataclass(frozen=True)
class ChangeResult:
    """The updated dimension and the ignored change requests, each with a ``reason``."""

    stocks: DataFrame
    ignored: DataFrame


def apply_changes(
    stocks_df: DataFrame,
    requests_df: DataFrame,
    updates: Mapping[str, str],
    now: datetime,
) -> ChangeResult:
    """Apply change requests in date order. Each closes the symbol's current version and inserts an updated copy.

    ``requests_df`` has ``change_id``, ``symbol`` and ``change_date``; ``updates`` maps each target attribute to the
    request column with its new value. A request must be dated after the start of the version it closes, so only the
    first request per symbol and date is applied, and the operation is idempotent.
    """
    current_df = get_current_versions(stocks_df)
    trimmed_df = requests_df.withColumn(
        "symbol", F.expr(cells.trim_whitespace("symbol"))
    )
    deduplicated_df = get_first_per_key(
        trimmed_df, ["symbol", "change_date"], "change_id"
    )
    # There are far fewer requests than versions. Truncating the lineage here avoids re-aggregating the dimension
    # for each use below.
    new_versions_df = materialize(
        _with_end_dates(
            deduplicated_df.join(current_df, "symbol")
            .filter("change_date > effective_from")
            .withColumns(
                {
                    **{
                        attribute: F.col(column)
                        for attribute, column in updates.items()
                    },
                    "source_stock_key": F.col("stock_key"),
                    "version": F.expr(
                        "version + row_number() over (partition by symbol order by change_date)"
                    ),
                    "effective_from": F.col("change_date"),
                }
            )
        )
    )
    keyed_versions_df = with_stock_keys(
        new_versions_df, get_max_key(stocks_df, "stock_key")
    )
    reason_expr = """
        case when effective_from is null then 'unknown_symbol'
             when change_date is null then 'missing_date'
             when change_date <= effective_from then 'not_after_current_version'
             else 'same_day_as_earlier_change' end"""
    ignored_df = trimmed_df.join(
        new_versions_df.select("change_id"), "change_id", "left_anti"
    )
    ignored_with_version_df = join_lookup(
        ignored_df,
        current_df.select("symbol", "effective_from"),
        ["symbol"],
        "left",
        row_id="change_id",
    )
    return ChangeResult(
        stocks=merge_versions(
            stocks_df,
            keyed_versions_df,
            now,
            succeeds=("source_stock_key", "stock_key"),
        ),
        ignored=ignored_with_version_df.selectExpr(
            *requests_df.columns, f"{reason_expr} as reason"
        ),
    )


def get_version_history(
    stocks_df: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return every version with its ``position`` in the symbol's history and whether fact loads use it."""
    selected_df = (
        stocks_df
        if symbols is None
        else stocks_df.filter(F.col("symbol").isin(*symbols))
    )
    output_cols = [
        "industry",
        "version",
        "is_current",
        "effective_from",
        "effective_to",
    ]
    ranked_df = with_preceding_aggregates(
        selected_df.select("stock_key", "symbol", *output_cols),
        ["symbol"],
        ["version", "stock_key"],
        {"_before": ("sum", "1")},
    )
    current_keys_df = get_current_versions(selected_df).selectExpr(
        "stock_key", "true as _in_use"
    )
    return ranked_df.join(current_keys_df, "stock_key", "left").selectExpr(
        "stock_key",
        "symbol",
        "int(coalesce(_before, 0) + 1) as position",
        *output_cols,
        "_in_use is true as used_for_loads",
    )


def build_validity_intervals(
    stocks_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Split each symbol's history into non-overlapping intervals, each with the version in effect.

    Where versions overlap, the latest start date takes precedence, then the highest key. Dates without a version
    have no interval. Intervals include ``valid_from`` and exclude ``valid_until``, and a symbol has at most one
    interval per calendar day.

    To avoid a range join between intervals and versions, each version is decomposed into aligned blocks of
    1, 2, 4, ... days, as in a segment tree. Each block keeps its highest-precedence version, and each interval looks
    up one block of each size.
    """
    calendar_start = f"date'{dates.CALENDAR_START}'"
    calendar_end = f"date'{dates.CALENDAR_END}'"
    clipped_df = stocks_df.selectExpr(
        "symbol",
        f"greatest(effective_from, {calendar_start}) as _start",
        f"date_add(least(effective_to, {calendar_end}), 1) as _stop",
        f"struct(effective_from as _since, stock_key as valid_stock_key, {', '.join(attributes)}) as _version",
    )
    latest_version = F.max("_version").alias("_version")
    versions_df = (
        clipped_df.filter("_start < _stop")
        .groupBy("symbol", "_start", "_stop")
        .agg(latest_version)
    )
    intervals_df = (
        versions_df.selectExpr("symbol", "explode(array(_start, _stop)) as valid_from")
        .repartition("symbol")
        .distinct()
        .selectExpr(
            "*",
            "lead(valid_from) over (partition by symbol order by valid_from) as valid_until",
        )
    )
    block_sizes = ", ".join(
        str(1 << level)
        for level in range(
            ((dates.CALENDAR_END - dates.CALENDAR_START).days + 1).bit_length()
        )
    )
    explode_sizes_expr = f"explode(array({block_sizes})) as _days"
    # For each size, keep only the version's first block if its index is odd and its last block if its index is
    # even. All other blocks are covered by a larger one.
    blocks_df = (
        versions_df.selectExpr("*", explode_sizes_expr)
        .selectExpr(
            "*",
            f"ceil(datediff(_start, {calendar_start}) / _days) as _first",
            f"datediff(_stop, {calendar_start}) div _days - 1 as _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "*",
            "explode(array(if(_first % 2 = 1, _first, null), if(_last % 2 = 0, _last, null))) as _block",
        )
        .dropna(subset="_block")
        .groupBy("symbol", "_days", "_block")
        .agg(latest_version)
    )
    probes_df = intervals_df.selectExpr("*", explode_sizes_expr).selectExpr(
        "*", f"datediff(valid_from, {calendar_start}) div _days as _block"
    )
    candidates_df = probes_df.join(blocks_df, ["symbol", "_days", "_block"])
    resolved_df = candidates_df.groupBy("symbol", "valid_from", "valid_until").agg(
        latest_version
    )
    return resolved_df.select("symbol", "valid_from", "valid_until", "_version.*").drop(
        "_since"
    )


def join_version_as_of(
    bars_df: DataFrame,
    stocks_df: DataFrame,
    attributes: Sequence[str],
    row_id: str = "price_key",
) -> DataFrame:
    """Add ``valid_stock_key`` and ``attributes`` from the symbol's version as of ``full_date``, or nulls if none."""
    range_condition = "full_date >= valid_from and full_date < valid_until"
    intervals_df = materialize(build_validity_intervals(stocks_df, attributes))
    return join_lookup(
        bars_df, intervals_df, ["symbol"], "left", row_id=row_id, where=range_condition
    ).drop("valid_from", "valid_until")


def _get_stored_version_state(
    stocks_df: DataFrame, sectors_df: DataFrame, tracked_attributes: Sequence[str]
) -> DataFrame:
    """Return each symbol's highest version number and its current row's key, start date and tracked attributes."""
    current_key_expr = "if(is_current, stock_key, null)"
    return (
        with_sector_name(stocks_df, sectors_df, "sector")
        .groupBy("symbol")
        .agg(
            F.expr("max(version) as _highest_version"),
            F.expr(f"max({current_key_expr}) as stock_key"),
            F.expr(f"max_by(effective_from, {current_key_expr}) as _current_from"),
            F.expr(
                f"max_by(struct({', '.join(tracked_attributes)}), {current_key_expr}) as _stored"
            ),
        )
    )


def _with_end_dates(versions_df: DataFrame) -> DataFrame:
    """End each new version the day before the symbol's next one starts. The last is current and open-ended."""
    next_start = F.lead("effective_from").over(
        Window.partitionBy("symbol").orderBy("effective_from")
    )
    end_date = F.coalesce(F.date_sub(next_start, 1), F.lit(dates.OPEN_END_DATE))
    return versions_df.withColumns(
        {"effective_to": end_date, "is_current": next_start.isNull()}
    )

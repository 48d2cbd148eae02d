"""Fact table maintenance: retention and deduplication."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates
from closebell.operators.layout import PARTITION_COLUMN
from closebell.operators.skew import join_lookup
from closebell.schemas import STOCK_DAY_KEYS
from closebell.sources.scratch import materialize

RETENTION_YEARS = 5
# Every Nth load also applies retention.
CLEANUP_INTERVAL_RUNS = 4

# Each month has one counter per day number from 0 to 31. Invalid day numbers above 31 overflow into extra rows.
_DAY_SLOTS = 32


def filter_facts_by_date_range(
    facts: DataFrame,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
) -> DataFrame:
    """Return facts with a valid date from ``first`` to ``last`` inclusive, pruning other years' partitions."""
    if PARTITION_COLUMN in facts.columns:
        facts = facts.filter(
            f"{PARTITION_COLUMN} is null or ({PARTITION_COLUMN} >= {first.year} and {PARTITION_COLUMN} <= {last.year})"
        )
    return facts.filter(dates.is_date_key_in_range(first, last))


def filter_to_incoming_dates(
    stored_df: DataFrame, incoming_df: DataFrame, date_col: str
) -> DataFrame:
    """Return the stored rows whose ``date_col`` value occurs in ``incoming_df``, since no other rows can match.

    The collected list of dates is bounded by the calendar size. The filter is pushed down to the scan, so a
    late-arriving bar reads only its own date rather than every date since.
    """
    dtype = dict(incoming_df.dtypes)[date_col]
    incoming_dates = [
        value for (value,) in incoming_df.select(date_col).distinct().collect()
    ]
    date_literals = ", ".join(
        f"{dtype}('{value}')" for value in incoming_dates if value is not None
    )
    return stored_df.filter(
        f"{date_col} in ({date_literals or 'null'}) or {None in incoming_dates} and {date_col} is null"
    )


def get_retention_cutoff(as_of: date, years: int = RETENTION_YEARS) -> date:
    """Return the latest date that the retention policy deletes."""
    if years < 1:
        raise ValueError(f"retention must keep at least one year, not {years}")
    return dates.subtract_years(as_of, years)


def is_expired(as_of: date, years: int = RETENTION_YEARS) -> Column:
    """Return a predicate for facts at least ``years`` old. Facts with an invalid date key never expire."""
    return dates.is_date_key_in_range(last=get_retention_cutoff(as_of, years))


def expired_facts(
    facts: DataFrame, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Return the facts that the retention policy deletes."""
    return filter_facts_by_date_range(facts, last=get_retention_cutoff(as_of, years))


def retained_facts(
    facts: DataFrame, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Return the facts that the retention policy keeps."""
    return facts.filter(~is_expired(as_of, years))


def count_facts_per_stock_day(facts: DataFrame, at_least: int = 1) -> DataFrame:
    """Count facts per stock and date as ``cnt``, keeping groups where ``cnt >= at_least``.

    Invalid ``date_key`` values are counted too. Nearly every stock-day has a single fact, so grouping by it would
    shuffle the whole table. Aggregating per-day counters by month shuffles only one row per stock and month.
    """
    monthly_df = aggregate_stock_months(facts).filter(
        f"array_max(day_counts) >= {int(at_least)}"
    )
    daily_df = monthly_df.selectExpr(
        "stock_key", "month_key", "posexplode(day_counts) as (slot, cnt)"
    )
    return daily_df.filter(f"cnt >= {int(at_least)}").selectExpr(
        "stock_key", "int(month_key + slot) as date_key", "cnt"
    )


def aggregate_stock_months(facts: DataFrame, *agg_exprs: str) -> DataFrame:
    """Compute ``day_counts``, indexed by offset from ``month_key``, and any ``agg_exprs`` per stock and month."""
    slotted_df = facts.selectExpr(
        "*", f"coalesce(pmod(date_key, 100) % {_DAY_SLOTS}, 0) as _slot"
    )
    count_exprs = ", ".join(
        f"count(*) filter (where _slot = {slot})" for slot in range(_DAY_SLOTS)
    )
    grouped_by_month = slotted_df.groupBy(
        "stock_key", F.expr("bigint(date_key) - _slot as month_key")
    )
    return grouped_by_month.agg(
        F.expr(f"array({count_exprs}) as day_counts"), *map(F.expr, agg_exprs)
    )


def duplicate_groups(facts: DataFrame) -> DataFrame:
    """Return the stock-days that have more than one fact, with the count as ``cnt``."""
    return count_facts_per_stock_day(facts, at_least=2)


def get_first_fact_keys(facts: DataFrame, duplicate_groups_df: DataFrame) -> DataFrame:
    """Return the lowest ``price_key`` in each of the :func:`duplicate_groups` as ``first_price_key``."""
    keys_df = facts.select("price_key", *STOCK_DAY_KEYS)
    duplicates_df = join_lookup(
        keys_df,
        duplicate_groups_df.select(*STOCK_DAY_KEYS),
        STOCK_DAY_KEYS,
        "left_semi",
        row_id="price_key",
    )
    return duplicates_df.groupBy(*STOCK_DAY_KEYS).agg(
        F.min("price_key").alias("first_price_key")
    )


def mark_duplicates(facts: DataFrame, first_keys_df: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, true for facts loaded after their stock-day's key from :func:`get_first_fact_keys`."""
    return join_lookup(
        facts, first_keys_df, STOCK_DAY_KEYS, "left", row_id="price_key"
    ).selectExpr(
        *facts.columns, "(price_key > first_price_key) is true as is_duplicate"
    )


def remove_duplicates(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by stock and date, keeping the first one loaded."""
    first_keys_df = materialize(
        get_first_fact_keys(facts, materialize(duplicate_groups(facts)))
    )
    return (
        mark_duplicates(facts, first_keys_df)
        .filter("not is_duplicate")
        .drop("is_duplicate")
    )

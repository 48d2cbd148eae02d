"""Monthly OHLCV bars per stock version, in a form that supports incremental merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates, exact
from closebell.reports import measures as m
from closebell.reports.measures import CLOSE, HIGH, LOW, OPEN, VOLUME, Measures
from closebell.reports.star import with_date_parts

KEYS = ("stock_key", "year", "month")


def aggregate_monthly_bars(facts: DataFrame) -> DataFrame:
    """Aggregate facts with a valid date into monthly bars.

    ``first_open`` and ``last_close`` store the date and load order alongside their ``value``, so that late-arriving
    bars can be ordered against them.
    """
    measures = Measures(
        trading_days=m.rows(),
        first_open=m.earliest(OPEN),
        month_high=m.min_or_max("max", HIGH),
        month_low=m.min_or_max("min", LOW),
        last_close=m.latest(CLOSE),
        total_volume=m.total(VOLUME, 0),
    )
    return measures.by(
        with_date_parts(facts.filter(dates.date_key_to_date().isNotNull())), *KEYS
    )


def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge monthly bars as if :func:`aggregate_monthly_bars` ran on all their facts, counting ``new_bars`` per month."""
    combined = existing.unionByName(
        incoming.withColumn("new_bars", F.col("trading_days")), allowMissingColumns=True
    )
    return combined.groupBy(*KEYS).agg(
        F.sum("trading_days").alias("trading_days"),
        F.min("first_open").alias("first_open"),
        F.max("month_high").alias("month_high"),
        F.min("month_low").alias("month_low"),
        F.max("last_close").alias("last_close"),
        F.expr(f"{exact.round_to_scale('sum(total_volume)', 0, 28)} as total_volume"),
        F.expr("coalesce(sum(new_bars), 0) as new_bars"),
    )

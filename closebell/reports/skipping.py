"""Data skipping metrics: how much of the fact table a filter on each key reads, to decide when to recluster it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.reports.studies import SPIKE_VOLUME
from closebell.schemas import FACTS
from closebell.sources.store import Store


def skipping_report(store: Store, volume_threshold: int = SPIKE_VOLUME) -> DataFrame:
    """Return one row per ``lookup`` type that matches any facts, with its distinct value count in ``lookup_values``.

    For a filter on the value of a randomly chosen fact, ``share_found`` is the expected fraction of facts that match
    (selectivity), and ``share_read`` is the expected fraction in row groups containing that value. ``share_found`` is
    a lower bound on ``share_read`` for any layout; appends and re-keying widen the gap. A file that was not laid out
    by this library counts as one row group.
    """
    lookups = {
        "day": "date_key",
        "month": "date_key div 100",
        "stock": "stock_key",
        "sector": "sector_key",
        "tier": "cap_tier_key",
        "country": "country_key",
        "heavy_volume": f"if(volume > {int(volume_threshold)}, 1, null)",
        # Matches every fact, which gives the row count of each row group.
        "all": "1",
    }
    stack_args = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in lookups.items()
    )
    row_group_counts = (
        store.read_with_row_groups(store.table(FACTS))
        .selectExpr(
            "row_group", f"stack({len(lookups)}, {stack_args}) as (lookup, value)"
        )
        .filter("value is not null")
        .groupBy("row_group", "lookup", "value")
        .count()
        .selectExpr("*", "max(count) over (partition by row_group) as group_rows")
    )
    value_counts = row_group_counts.groupBy("lookup", "value").agg(
        F.sum("count").alias("found"), F.sum("group_rows").alias("read")
    )
    weighted_means = value_counts.groupBy("lookup").agg(
        F.count("*").alias("lookup_values"),
        *(
            F.expr(f"sum(double(found) * {metric}) / sum(found) as {metric}")
            for metric in ("found", "read")
        ),
    )
    share_exprs = (
        f"round({metric} / max(found) over (), 6) as share_{metric}"
        for metric in ("found", "read")
    )
    return weighted_means.selectExpr("lookup", "lookup_values", *share_exprs).filter(
        "lookup != 'all'"
    )

"""Physical layout of the fact table, clustered so that a filter on any key benefits from data skipping.

The table is partitioned by year. Within a partition, facts are sorted along a space-filling curve over volume, date,
country, tier, sector and stock. Each key is ranked so that every bit of its rank halves the rows, and the curve
interleaves those bits, as in Z-ordering. Cells are in Gray code order: adjacent cells differ in one bit, so a row group
spanning two cells has a wide range in only one key. Files hold many row groups, so Parquet statistics and dictionaries
prune most of a file that can't be skipped entirely. The larger the table, the more bits of each key take effect.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions import dates

# The fact table's partition column. It is not one of the table's declared columns.
PARTITION_COLUMN = "year"
# Partition for facts whose date key is not a calendar day. They never expire, so they stay out of the year partitions.
UNDATED_PARTITION = 0

# Target number of row groups per table, subject to these bounds on rows per group.
TARGET_ROW_GROUPS = 4096
MIN_GROUP_ROWS = 1 << 9
MAX_GROUP_ROWS = 1 << 19

# The key that supplies each bit of the curve, most significant first. The volume bit isolates only the highest volumes.
CLUSTERING_CURVE = (
    "volume month month country tier sector sector tier tier sector country stock month stock month sector country"
    " stock week stock week"
).split()
# A year with fewer row groups than this can't be clustered by every key, so the short curve prioritizes stock and date.
SHORT_CURVE_GROUP_THRESHOLD = 32
SHORT_CLUSTERING_CURVE = "volume stock stock stock month month month stock".split()

# Bit width of a rank. One quantile is computed for each possible rank.
_RANK_BITS = 6
_NUM_RANKS = 1 << _RANK_BITS
_SEGMENT_KEYS = {
    "country": "country_key",
    "tier": "cap_tier_key",
    "sector": "sector_key",
}
_PROFILED_COLUMNS = ("date_key", "stock_key", "volume", *_SEGMENT_KEYS.values())
_POSITION_COLUMN = "_position"
# ``price_key`` is the final sort key so that a stock-day of any size can be split across files.
_SORT_COLUMNS = (
    PARTITION_COLUMN,
    _POSITION_COLUMN,
    "stock_key",
    "date_key",
    "price_key",
)


def compute_row_group_size(table_row_count: int) -> int:
    """Return the rows per row group, chosen so that even a small table has enough row groups for data skipping."""
    return min(
        max(table_row_count // TARGET_ROW_GROUPS, MIN_GROUP_ROWS), MAX_GROUP_ROWS
    )


def profile() -> list[Column]:
    """Return the row count and quantile aggregates from which :meth:`FactLayout.of` derives a layout."""
    percentiles = [(rank + 0.5) / _NUM_RANKS for rank in range(_NUM_RANKS)]
    percentiles_sql = ", ".join(f"{percentile}D" for percentile in percentiles)
    quantile_exprs = (
        f"percentile_approx({name}, array({percentiles_sql}), {8 * _NUM_RANKS}) as {name}_quantiles"
        for name in _PROFILED_COLUMNS
    )
    return [F.count("*").alias("profiled_rows"), *map(F.expr, quantile_exprs)]


@dataclass(frozen=True)
class FactLayout:
    """The SQL expression for a fact's position on the clustering curve, and the number of rows per row group."""

    position: str
    group_rows: int

    @classmethod
    def of(cls, stats: Mapping, table_group_rows: int = 0) -> "FactLayout":
        """Build a layout from :func:`profile` statistics. A small batch added to a large table uses its row group size."""
        row_count = stats["profiled_rows"]
        group_rows = max(compute_row_group_size(row_count), table_group_rows)
        quantiles = {
            name: stats[f"{name}_quantiles"] or [0] * _NUM_RANKS
            for name in _PROFILED_COLUMNS
        }
        max_quantiles_per_year = max(
            Counter(key // 10_000 for key in quantiles["date_key"]).values()
        )
        num_row_groups = row_count * max_quantiles_per_year // _NUM_RANKS // group_rows
        # Cells much smaller than a row group don't improve data skipping and only fragment each stock's time series.
        curve = (
            CLUSTERING_CURVE
            if num_row_groups >= SHORT_CURVE_GROUP_THRESHOLD
            else SHORT_CLUSTERING_CURVE
        )[: num_row_groups.bit_length() + 4]
        return cls(_position(curve, quantiles), group_rows)

    @classmethod
    def fitted_to(cls, facts_df: DataFrame, table_group_rows: int = 0) -> "FactLayout":
        """Profile the keys and volumes of ``facts_df`` in a separate pass and build a layout with :meth:`of`."""
        return cls.of(facts_df.agg(*profile()).first().asDict(), table_group_rows)

    def clustered(
        self, facts_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition and sort facts in storage order, with one partition per write task."""
        partition_args = [num_partitions] if num_partitions else []
        return self._sorted(
            self._placed(facts_df).repartitionByRange(*partition_args, *_SORT_COLUMNS)
        )

    def sorted(self, facts_df: DataFrame) -> DataFrame:
        """Sort facts in storage order within each partition, without a shuffle."""
        return self._sorted(self._placed(facts_df))

    def _placed(self, facts_df: DataFrame) -> DataFrame:
        year = F.when(dates.is_date_key_in_range(), F.expr(dates.YEAR)).otherwise(
            UNDATED_PARTITION
        )
        return facts_df.withColumns(
            {PARTITION_COLUMN: year, _POSITION_COLUMN: F.expr(self.position)}
        )

    @staticmethod
    def _sorted(positioned_df: DataFrame) -> DataFrame:
        return positioned_df.sortWithinPartitions(*_SORT_COLUMNS).drop(_POSITION_COLUMN)


def _position(curve: Sequence[str], quantiles: Mapping[str, Sequence[int]]) -> str:
    """Build SQL for the curve position. Gray decoding is linear over XOR, so each key contributes a constant per rank."""
    stock_ranks = reversed(range(0, _NUM_RANKS, _NUM_RANKS >> curve.count("stock")))
    rank_conditions = {
        "volume": [(f"volume > {quantiles['volume'][-2]}", _NUM_RANKS - 1)],
        # Two bits for the quarter, and two for the month within it.
        "month": [
            (
                f"{dates.MONTH} = {month + 1}",
                (month // 3 * 4 + month % 3) * _NUM_RANKS // 16,
            )
            for month in range(12)
        ],
        "week": [
            (f"date_key % 100 div 8 = {week}", week * _NUM_RANKS // 4)
            for week in range(4)
        ],
        "stock": [
            (f"stock_key >= {quantiles['stock_key'][rank]}", rank)
            for rank in stock_ranks
        ],
        **{
            key: _rank_by_frequency(column, quantiles[column])
            for key, column in _SEGMENT_KEYS.items()
        },
    }
    clauses_per_key = (
        " ".join(
            f"when {condition} then {_encode_curve_bits(curve, key, rank)}"
            for condition, rank in rank_conditions[key]
        )
        for key in dict.fromkeys(curve)
    )
    return " ^ ".join(
        f"(case {when_clauses} else 0 end)" for when_clauses in clauses_per_key
    )


def _rank_by_frequency(column: str, quantiles: Sequence[int]) -> list[tuple[str, int]]:
    """Return a (SQL condition, rank) pair per value, most frequent first, using the midpoint of the ranks it covers.

    The first bit then separates a dominant value from all others, regardless of where its key sorts among them.
    """
    rank_conditions, cumulative_count = [], 0
    for value, count in Counter(quantiles).most_common():
        rank_conditions.append(
            (f"{column} = {value}", cumulative_count + (count - 1) // 2)
        )
        cumulative_count += count
    return [*rank_conditions, ("true", _NUM_RANKS - 1)]


def _encode_curve_bits(curve: Sequence[str], key: str, rank: int) -> int:
    """Return the XOR mask for a key's rank. Each set bit flips its own bit of the position and all lower bits."""
    mask = 0
    for rank_bit, curve_index in enumerate(
        (index for index, curve_key in enumerate(curve) if curve_key == key), start=1
    ):
        if rank >> (_RANK_BITS - rank_bit) & 1:
            mask ^= (1 << (len(curve) - curve_index)) - 1
    return mask

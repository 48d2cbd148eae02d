"""Pack documents into training sequences with little padding by solving a cutting-stock problem.

Spark builds a small histogram of piece lengths, :mod:`closebell.llm.cutting_stock` plans packing patterns for it, and
Spark assigns the pieces to pattern slots by rank. Documents are split at multiples of the sequence capacity, and are
split further only if the corpus has lengths that cannot be packed efficiently.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.columns import select_id_and_text
from closebell.llm.cutting_stock import Pattern, plan_bins
from closebell.llm.tasks import (
    Batches,
    slice_batches_by_size,
    map_batches,
    lengths_to_offsets,
)
from closebell.llm.token_ids import ID_TYPE, DocumentEncoder, pack_ids
from closebell.operators.ordering import with_global_row_number
from closebell.sources.literals import create_literal_df
from closebell.sources.scratch import write_scratch_table

CAPACITY = 2048
# Lengths are rounded up into this many buckets, which bounds the linear program but wastes half a bucket per piece.
LENGTH_CLASSES = 256
# Remainders are split more finely while the plan needs over this fraction more sequences than a perfect packing.
MAX_WASTE = 0.02


@dataclass(frozen=True)
class SequencePlan:
    """The number of sequences per packing pattern. Sizes and the capacity ``room`` are in units of ``step`` tokens."""

    step: int
    room: int
    sequences: Counter[Pattern]

    @classmethod
    def for_lengths(
        cls, length_counts: Mapping[int, int], capacity: int
    ) -> "SequencePlan":
        """Build a plan from a histogram of piece lengths."""
        max_length = max(length_counts.keys() - {capacity}, default=capacity)
        step = 1 << ((max_length - 1) // LENGTH_CLASSES).bit_length()
        bin_capacity = capacity // step
        size_counts = Counter()
        for length, count in length_counts.items():
            size_counts[min(math.ceil(length / step), bin_capacity)] += count
        return cls(step, bin_capacity, plan_bins(size_counts, bin_capacity))

    def is_tight(self, max_waste: float) -> bool:
        """Return whether the plan needs at most a fraction ``max_waste`` more sequences than a perfect packing."""
        full_sequences = (
            sum(sum(pattern) * count for pattern, count in self.sequences.items())
            / self.room
        )
        return self.sequences.total() <= math.ceil(full_sequences * (1 + max_waste))

    def places(self) -> list[dict]:
        """Return each pattern slot's range of piece ranks and the ``shift`` that maps a rank to a sequence id."""
        patterns = sorted(self.sequences.items(), reverse=True)
        first_sequences = lengths_to_offsets([count for _, count in patterns]).tolist()
        slots = [
            (size, first, count)
            for (sizes, count), first in zip(patterns, first_sequences)
            for size in sizes
        ]
        rank_ranges, rank = [], 1
        for size, first_sequence, count in sorted(slots, key=lambda slot: -slot[0]):
            rank_ranges.append(
                {
                    "size": size,
                    "first": rank,
                    "last": rank + count - 1,
                    "shift": first_sequence - rank,
                }
            )
            rank += count
        return rank_ranges


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = CAPACITY,
    max_waste: float = MAX_WASTE,
    reduce: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Assign each piece from :func:`split_into_pieces` a ``sequence_id`` and ``offset``, both 0-based and contiguous.

    A null or empty text encodes to just the end token, and a very long text spans as many sequences as it needs.

    Pieces are ranked by descending length, then by id (nulls first) and start. Duplicate rows are each packed
    separately. Only the histogram and the plan are held on the driver, and ``capacity`` bounds the size of both.
    ``reduce`` can replace the ``ids`` column with something smaller before the pieces are materialized and shuffled.
    """

    def materialize_pieces(split_size: int) -> DataFrame:
        pieces = reduce(split_into_pieces(docs, encoder, capacity, split_size))
        keyed = pieces.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("piece")
        )
        return write_scratch_table(keyed, "pieces")

    keyed_pieces = materialize_pieces(capacity)
    length_counts = dict(keyed_pieces.groupBy("piece.length").count().collect())
    split_size, plan = capacity, SequencePlan.for_lengths(length_counts, capacity)
    while not plan.is_tight(max_waste) and split_size > 1:
        split_size //= 2
        plan = SequencePlan.for_lengths(
            _split_length_histogram(length_counts, capacity, split_size), capacity
        )
    return _placed(
        keyed_pieces if split_size == capacity else materialize_pieces(split_size), plan
    )


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int, split_size: int
) -> DataFrame:
    """Tokenize each row and split it into full sequences, then split the remainder every ``split_size`` tokens.

    Returns ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, and ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing only the end token. Rows with a null or duplicate
    id are split like any other. No shuffle is required.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_split(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "text"):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            token_counts = np.diff(offsets)
            tail_starts = offsets[1:] - token_counts % capacity
            starts = [
                _concat_ranges(offsets[:-1], tail_starts, capacity),
                _concat_ranges(tail_starts, offsets[1:], split_size),
            ]
            boundaries = np.sort(np.concatenate([*starts, offsets[-1:]]))
            row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": boundaries[:-1] - offsets[row_indices],
                    "length": np.diff(boundaries),
                    "doc_tokens": token_counts[row_indices],
                    "ids": pack_ids(ids, boundaries),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        encode_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
    )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray, step: int) -> np.ndarray:
    """Concatenate ``range(start, stop, step)`` for each pair of start and stop."""
    counts = -((starts - stops) // step)
    return np.repeat(
        starts - step * lengths_to_offsets(counts)[:-1], counts
    ) + step * np.arange(counts.sum())


def _split_length_histogram(
    length_counts: Mapping[int, int], capacity: int, split_size: int
) -> Counter[int]:
    split_counts: Counter[int] = Counter()
    for length, count in length_counts.items():
        num_splits, remainder = (
            (0, length) if length == capacity else divmod(length, split_size)
        )
        split_counts[split_size] += num_splits * count
        split_counts[remainder] += count if remainder else 0
    return +split_counts


def _placed(keyed_pieces: DataFrame, plan: SequencePlan) -> DataFrame:
    """Rank pieces by length and assign them to sequences. Payload columns are shuffled only once, in the final join."""
    size_expr = f"least(ceil(piece.length / {plan.step}), {plan.room}) as size"
    piece_sizes = keyed_pieces.selectExpr(
        "key", "piece.doc_id", "piece.start", "piece.length", size_expr
    )
    slots = create_literal_df(
        keyed_pieces.sparkSession,
        "size long, first long, last long, shift long",
        plan.places(),
    )
    window = Window.partitionBy("sequence_id").orderBy("rank")
    assignments = (
        with_global_row_number(
            piece_sizes, [F.desc("length"), "doc_id", "start", "key"], "rank"
        )
        .join(F.broadcast(slots), "size")
        .filter("rank between first and last")
        .withColumn("sequence_id", F.col("rank") + F.col("shift"))
        .select(
            "key",
            "sequence_id",
            (F.sum("length").over(window) - F.col("length")).alias("offset"),
        )
    )
    return keyed_pieces.join(assignments, "key").select(
        "piece.*", "sequence_id", "offset"
    )

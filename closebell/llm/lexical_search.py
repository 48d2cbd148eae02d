"""Rank documents against a set of query items with BM25, scanning the raw text instead of building an index.

All query terms are added to one Aho-Corasick automaton, padded with spaces so that only whole terms match. The first
pass over the corpus aggregates document frequencies and lengths. The second pass maps matched terms to the items that
contain them, and each task keeps only its top-k documents per item. Document text and postings are never shuffled.

Scores are integers, so they don't depend on summation order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.columns import select_id_and_text, sanitize_text
from closebell.llm.tasks import (
    Batches,
    slice_batches_by_size,
    map_batches,
    lengths_to_offsets,
)
from closebell.operators.ordering import with_preceding_aggregates
from closebell.sources.scratch import write_scratch_table

# Items are searched in blocks of at most this size plus one item, which limits the automaton to a few hundred MB.
BLOCK_BYTES = 8 << 20
# Limits for batched scoring of the most common query terms: number of terms, texts per batch and cells per matrix.
COMMON_TERMS = 128
TEXTS_AT_ONCE = 64
MATRIX_CELLS = 1 << 22
# Number of candidate hits a task buffers before pruning them.
PENDING_HITS = 1 << 16
# Top hits are first merged in groups of this many tasks, so no single task receives all candidates for an item.
MERGED_TASKS = 1024

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are case-folded.
_FOLDED = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(0x100)
).lower()
_BETWEEN_TERMS = r"[\p{ASCII}&&\P{Alnum}]+"
_HITS = pa.schema({"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25. ``k1`` (term frequency saturation) is scaled by 10, and ``b`` (length normalization) by 100."""

    k1: int = 20
    b: int = 50

    @staticmethod
    def weight(num_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def saturated(
        self, term_freqs: np.ndarray, length: int, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return the saturated term frequencies for a document of ``length`` terms, scaled by 1,000,000."""
        norm = 100 - self.b + self.b * length * num_docs // total_length
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1 * norm)


class TermAutomaton:
    """Match query terms in a text and map each term to the items that contain it.

    A few common terms account for most matches between texts and items, so each gets a row in a dense term-item matrix.
    All other terms map to a final all-zero row and use posting lists instead.
    """

    def __init__(self, item_ids: pa.Array, texts: Sequence[str]):
        items_by_term: dict[bytes, list[int]] = {}
        for item, text in enumerate(texts):
            for term in dict.fromkeys(text.encode().translate(_FOLDED).split()):
                items_by_term.setdefault(term, []).append(item)
        self.item_ids = item_ids
        self.terms = len(items_by_term)
        postings = list(items_by_term.values())
        max_rows = max(MATRIX_CELLS // max(len(texts), 1), 1)
        self.texts_at_once = min(TEXTS_AT_ONCE, max_rows)
        common = np.argsort([-len(items) for items in postings], kind="stable")[
            : min(COMMON_TERMS, max_rows - 1)
        ]
        self._matrix, self._matrix_rows = np.zeros(
            (len(common) + 1, len(texts))
        ), np.full(self.terms, len(common))
        for row, term in enumerate(common):
            self._matrix[row, postings[term]] = 1
            self._matrix_rows[term], postings[term] = row, []
        self._starts = lengths_to_offsets(np.fromiter(map(len, postings), np.int64))
        self._items = np.fromiter(
            (item for items in postings for item in items), np.intp
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(items_by_term):
            self._automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and frequencies of the query terms in a UTF-8 text, and the text's total term count."""
        padded = b" %b " % text.translate(_FOLDED)
        is_space = np.frombuffer(padded, np.uint8) == 0x20
        matches = self._automaton.iter(padded.decode("latin-1")) if self.terms else ()
        term_ids, term_freqs = np.unique(
            np.fromiter(map(itemgetter(1), matches), np.int32), return_counts=True
        )
        return term_ids, term_freqs, int(np.count_nonzero(is_space[:-1] > is_space[1:]))

    def sums_by_item(
        self, term_ids: Sequence[np.ndarray], term_scores: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield one array per text, holding for each item the sum of ``term_scores`` over the terms it contains.

        Common terms are scored for all texts in one matrix multiplication, which is exact for sums of up to 53 bits.
        """
        weights = np.zeros((len(term_ids), len(self._matrix)))
        for row, doc_terms, doc_scores in zip(weights, term_ids, term_scores):
            row[self._matrix_rows[doc_terms]] = doc_scores
        for common_sums, doc_terms, doc_scores in zip(
            weights @ self._matrix, term_ids, term_scores
        ):
            sums = common_sums.astype(np.int64)
            starts = self._starts[doc_terms]
            sizes = self._starts[doc_terms + 1] - starts
            offsets = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            np.add.at(
                sums,
                self._items[offsets + np.arange(len(offsets))],
                np.repeat(doc_scores, sizes),
            )
            yield sums


def search_documents(
    items: DataFrame,
    docs: DataFrame,
    top: int = 50,
    ranking: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0 as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has the columns ``item_id`` and ``text``. Rows that share an id, including null, are merged into one item
    with the union of their terms. Ties are broken by ascending ``doc_id``, nulls last. Every row of ``docs`` counts as
    a document, including duplicates, and is never truncated. Texts that are null or have no terms are excluded from the
    corpus statistics and produce no hits, whether as documents or as items. The corpus is scanned twice for every
    ``block_bytes`` of items; the block size does not affect the results.
    """
    corpus = select_id_and_text(docs)
    block_results = []
    for block in _iter_item_blocks(items, block_bytes):
        automaton = TermAutomaton(
            block["item_id"].combine_chunks(), block["text"].to_pylist()
        )
        automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
        hits = _top_hits_per_partition(
            corpus,
            automaton_bc,
            _compute_corpus_stats(corpus, automaton_bc, automaton.terms),
            top,
            ranking,
        )
        merged = _rank_top_hits(
            hits.withColumn("lane", F.expr(f"spark_partition_id() div {MERGED_TASKS}")),
            top,
            "lane",
        )
        block_results.append(
            write_scratch_table(_rank_top_hits(merged, top), "search-hits")
        )
        automaton_bc.destroy()
    return reduce(DataFrame.union, block_results)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in size-bounded blocks of ``item_id`` and ``text``. At least one block is always yielded.

    Each item's text is reduced to its distinct terms, so it is no larger than its part of the automaton, however many
    rows share its id. Terms are deduplicated map-side before the shuffle.
    """
    rows = items.select(F.col("item_id").cast("long"), sanitize_text()).toDF(
        "item_id", "text"
    )
    terms = rows.select(
        "item_id", F.explode(F.split("text", _BETWEEN_TERMS)).alias("term")
    ).distinct()
    merged_items = terms.groupBy("item_id").agg(
        F.concat_ws(" ", F.collect_list("term")).alias("text")
    )
    size_expr = "octet_length(text) + 8L"
    if (rows.selectExpr(f"sum({size_expr})").first()[0] or 0) <= block_bytes:
        yield merged_items.toArrow()
        return
    offsets = with_preceding_aggregates(
        merged_items, [], ["item_id"], {"before": ("sum", size_expr)}
    )
    blocks = write_scratch_table(
        offsets.selectExpr("*", f"coalesce(before, 0) div {block_bytes} as block"),
        "search-items",
    )
    for (block_id,) in blocks.select("block").distinct().toLocalIterator():
        yield blocks.filter(F.col("block") == block_id).toArrow()


def _compute_corpus_stats(
    corpus: DataFrame, automaton_bc: Broadcast, num_terms: int
) -> np.ndarray:
    """Return each query term's document frequency, followed by the count and total length of non-empty documents."""

    def count_partition(batches: Batches) -> Batches:
        sums = np.zeros(num_terms + 2, np.int64)
        for batch in slice_batches_by_size(batches, "text"):
            for term_ids, _, length in map(
                automaton_bc.value.scan, _texts_as_bytes(batch)
            ):
                sums[term_ids] += 1
                sums[num_terms:] += length > 0, length
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "count": sums[indices]})

    partial_counts = map_batches(
        corpus.select("text"), count_partition, "cell long, count long"
    )
    indices, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    totals = np.zeros(num_terms + 2, np.int64)
    totals[indices.to_numpy()] = counts.to_numpy()
    return totals


def _top_hits_per_partition(
    corpus: DataFrame,
    automaton_bc: Broadcast,
    stats: np.ndarray,
    top: int,
    ranking: Bm25,
) -> DataFrame:
    *doc_freqs, num_docs, total_length = stats.tolist()
    idf = np.array(
        [ranking.weight(num_docs, doc_freq) for doc_freq in doc_freqs], np.int32
    )

    def iter_term_scores(
        batches: Batches,
    ) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
        for batch in slice_batches_by_size(batches, "text"):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), _texts_as_bytes(batch)
            ):
                term_ids, term_freqs, length = automaton_bc.value.scan(text)
                if len(term_ids):
                    term_scores = idf[term_ids] * ranking.saturated(
                        term_freqs, length, num_docs, total_length
                    )
                    yield doc_id, term_ids, term_scores

    def search_partition(batches: Batches) -> Batches:
        automaton = automaton_bc.value
        accumulator = _TopKAccumulator(len(automaton.item_ids), top)
        for group in batched(iter_term_scores(batches), automaton.texts_at_once):
            doc_ids, term_ids, term_scores = zip(*group)
            for doc_id, scores in zip(
                doc_ids, automaton.sums_by_item(term_ids, term_scores)
            ):
                accumulator.offer(doc_id, scores)
        top_hits = accumulator.pruned()
        yield from top_hits.set_column(
            0, "item_id", automaton.item_ids.take(top_hits["item"])
        ).to_batches()

    return map_batches(
        corpus, search_partition, "item_id long, doc_id long, score long"
    )


class _TopKAccumulator:
    """Track the top-k documents per item, skipping any that score below the item's current k-th best."""

    def __init__(self, items: int, top: int):
        self._top = top
        self._least = np.ones(items, np.int64)
        self._best = _HITS.empty_table()
        self._offers: list[tuple[np.ndarray, int | None, np.ndarray]] = []
        self._pending = 0

    def offer(self, doc_id: int | None, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self._least)
        if len(items):
            self._offers.append((items, doc_id, scores[items]))
            self._pending += len(items)
        if self._pending > max(PENDING_HITS, len(self._best)):
            self.pruned()

    def pruned(self) -> pa.Table:
        if self._offers:
            items, doc_ids, scores = zip(*self._offers)
            hit_doc_ids = pa.array(doc_ids, pa.int64()).take(
                np.repeat(np.arange(len(items)), list(map(len, items)))
            )
            candidates = pa.table(
                [np.concatenate(items), hit_doc_ids, np.concatenate(scores)],
                schema=_HITS,
            )
            sort_keys = [
                ("item", "ascending"),
                ("score", "descending"),
                ("doc_id", "ascending"),
            ]
            hits = pa.concat_tables([self._best, candidates]).sort_by(sort_keys)
            hit_items = hits["item"].to_numpy()
            rank = 1 + np.arange(len(hit_items)) - np.searchsorted(hit_items, hit_items)
            self._least[hit_items[rank == self._top]] = hits["score"].to_numpy()[
                rank == self._top
            ]
            self._best, self._offers, self._pending = (
                hits.filter(rank <= self._top),
                [],
                0,
            )
        return self._best


def _rank_top_hits(hits: DataFrame, top: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("item_id", *partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = hits.select(
        "item_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(F.col("rank") <= top)


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()

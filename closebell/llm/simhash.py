"""SimHash near-duplicate detection using an exact, tiled Hamming distance search.

If two fingerprints are within Hamming distance ``radius``, their popcounts also differ by at most ``radius``. Each tile
holds fingerprints with the same popcount. Tile pairs whose popcounts differ by more are pruned, and the remaining pairs
are compared using XOR and popcount. The same bound holds for the sum of per-segment popcount differences when a
fingerprint is split into halves, thirds and so on. Larger corpora are partitioned on more segments, which prunes a
larger fraction of the pairs without changing the result.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebell.llm.columns import sanitize_text
from closebell.llm.components import spanning_forest_edges, with_component_ids
from closebell.llm.tasks import Batches, map_batches, ship_library
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import write_scratch_table

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42
TILE_ROWS = 4096

_SHINGLE_BATCH_SIZE = 1 << 15
_STRIP_ROWS = 16
# Stop adding segments before the number of neighbours per tile exceeds this limit.
_MAX_NEIGHBOURS = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    Each bit is a majority vote over the XXH64 hashes of all word shingles, with ties resolved to 0. The text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        window = words[start : start + _SHINGLE_BATCH_SIZE + shingle_size - 1]
        shingles = map(
            b" ".join, zip(*(window[shift:] for shift in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def group_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id in its component.

    Null and empty texts have fingerprint 0 and are matched like any other. Every input row produces an output row, and
    duplicate rows get identical results. Rows with a null id are grouped as usual, but ``component_id`` is null only if
    all ids in the group are null. Fingerprints are deduplicated before comparison, so exact copies cost no more to
    compare than a single document. Long texts are not truncated.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    groups_df = write_scratch_table(
        _group_fingerprints(fingerprints_df, F.col("doc_id"), radius, tile_rows).drop(
            "first_id"
        ),
        "groups",
    )
    grouped_df = join_lookup(
        fingerprints_df.select("doc_id", "node"), groups_df, ["node"], row_id="doc_id"
    )
    return grouped_df.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`group_by_simhash` group, choosing the smallest id."""
    groups_df = _group_fingerprints(
        _materialize_fingerprints(docs_df, shingle_words),
        F.col("identity"),
        radius,
        tile_rows,
    )
    canonical_keys_df = groups_df.filter("first_id = component_id").select(
        F.col("first_id").alias("identity")
    )
    # Matching the join key types lets dropDuplicates reuse the join's partitioning, so texts are shuffled only once.
    keyed_df = docs_df.select(
        _row_key().cast(canonical_keys_df.schema["identity"].dataType), F.struct("*")
    ).toDF("identity", "row")
    return (
        keyed_df.join(canonical_keys_df.hint("merge"), "identity")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def find_near_duplicate_edges(
    nodes_df: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in the ``node`` column.

    The edges yield the same connected components as the full set of pairs within Hamming distance ``radius``.
    """
    bounds = compute_segment_bounds(nodes_df.count(), radius, tile_rows)
    base = _cell_base(bounds, radius)
    popcount_exprs = [
        f"bit_count(shiftrightunsigned(node, {low}) << {64 - high + low})"
        for low, high in pairwise(bounds)
    ]
    cell_expr = " + ".join(
        f"{popcount} * {base**index}L" for index, popcount in enumerate(popcount_exprs)
    )
    node_cells_df = nodes_df.selectExpr("node", f"{cell_expr} as cell")
    oversized_cells_df = (
        node_cells_df.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    tiles_df = write_scratch_table(
        join_lookup(
            node_cells_df,
            write_scratch_table(oversized_cells_df, "crowded-cells"),
            ["cell"],
            "left",
            row_id="node",
        )
        .groupBy("cell", F.expr("pmod(xxhash64(node), coalesce(tiles, 1)) as tile"))
        .agg(F.collect_list("node").alias("nodes")),
        "tiles",
    )

    cell_offsets = [
        offset
        for offset in _neighbour_cell_offsets(len(popcount_exprs), radius, base)
        if offset >= 0
    ]
    neighbours_expr = f"explode(array({', '.join(f'cell + {offset}L' for offset in cell_offsets)})) as other_cell"
    other_tiles_df = tiles_df.toDF("other_cell", "other_tile", "other_nodes")
    pair_keys_df = (
        tiles_df.selectExpr("cell", "tile", neighbours_expr)
        .join(other_tiles_df.drop("other_nodes"), "other_cell")
        .filter("cell < other_cell or tile <= other_tile")
    )
    # Force a sort-merge join even for small inputs: the shuffle balances bytes, and so comparisons, across tasks.
    tile_pairs_df = pair_keys_df.join(tiles_df, ["cell", "tile"]).join(
        other_tiles_df.hint("merge"), ["other_cell", "other_tile"]
    )

    def compare_tile_pairs(batches: Batches) -> Batches:
        for batch in batches:
            tile_pairs = zip(batch["nodes"], batch["other_nodes"])
            edges = [
                compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in tile_pairs
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    return map_batches(
        tile_pairs_df.select("nodes", "other_nodes"),
        compare_tile_pairs,
        "a long, b long",
    )


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N array of fingerprint edges with the same connectivity as all cross-tile pairs within ``radius``."""
    matches = []
    for start in range(0, len(left), _STRIP_ROWS):
        differing_bits = (left[start : start + _STRIP_ROWS, None] ^ right).view(
            np.uint64
        )
        matches.append(
            np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
            + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    nodes = np.concatenate([left, right])
    edges = nodes[
        np.array(
            spanning_forest_edges(left_indices, right_indices + len(left), len(nodes))
        )
    ]
    return edges[:, edges[0] != edges[1]]


def compute_segment_bounds(
    num_fingerprints: int, radius: int, tile_rows: int
) -> list[int]:
    """Return the bit boundaries of the fewest segments whose popcounts give about one tile per cell."""
    bounds = [0, 64]
    while True:
        widths = [high - low for low, high in pairwise(bounds)]
        cell_fraction = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        next_bounds = [64 * index // len(bounds) for index in range(len(bounds) + 1)]
        base = _cell_base(next_bounds, radius)
        if (
            num_fingerprints * cell_fraction <= tile_rows
            or base ** len(bounds) >= 1 << 62
        ):
            return bounds
        if (
            len(list(_neighbour_cell_offsets(len(bounds), radius, base)))
            > _MAX_NEIGHBOURS
        ):
            return bounds
        bounds = next_bounds


def _cell_base(bounds: list[int], radius: int) -> int:
    """Return the radix for packing segment popcounts into a cell id, with headroom so neighbour offsets never carry."""
    return max(high - low for low, high in pairwise(bounds)) + 2 * radius + 1


def _neighbour_cell_offsets(num_segments: int, radius: int, base: int) -> Iterator[int]:
    """Yield the id offset of every cell whose segment popcounts are within L1 distance ``radius``."""
    if not num_segments:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for remaining_offset in _neighbour_cell_offsets(
            num_segments - 1, radius - abs(delta), base
        ):
            yield delta + base * remaining_offset


def _row_key() -> Column:
    """Build a key that is equal only for duplicate rows and sorts by id with nulls last."""
    fields = [
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ]
    return F.struct(*fields).alias("identity")


def _materialize_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    ship_library(docs_df.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    node_col = fingerprint_udf(sanitize_text().cast("binary")).alias("node")
    return write_scratch_table(
        docs_df.select("doc_id", _row_key(), node_col), "fingerprints"
    )


def _group_fingerprints(
    fingerprints_df: DataFrame, id_col: Column, radius: int, tile_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum ``id_col`` over its own rows and over its component."""
    nodes_df = write_scratch_table(
        fingerprints_df.groupBy("node").agg(F.min(id_col).alias("first_id")),
        "distinct-fingerprints",
    )
    return with_component_ids(
        nodes_df, find_near_duplicate_edges(nodes_df, radius, tile_rows)
    )

"""Deduplicate embeddings using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

A vector's sketch is the sign bits of its random projections, and each hash table buckets on a subset of those bits.
Only ids and sketches are shuffled into buckets, where pairs are pruned by Hamming distance. Vectors are fetched only
for the remaining candidates, and each pair is verified exactly in the first table where it collides. Exact duplicates
are collapsed first, oversized buckets are split into block pairs compared across many tasks, and tasks emit members,
counts and a spanning forest rather than pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.components import spanning_forest_edges, with_component_ids
from closebell.llm.tasks import Batches, map_batches, ship_library
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import write_scratch_table

MIN_COSINE = 0.93
# False-negative rate for a pair at the threshold; sets the number of tables. Closer pairs are missed far less often.
MISS_RATE = 0.001
# Target number of vectors per bucket for the largest label; sets the number of hash bits.
BUCKET_ROWS = 2048
MIN_BITS = 4
BLOCK_ROWS = 4096
SEED = 0

_SKETCH_COLUMNS = ("signs_0", "signs_1", "signs_2")
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
_CONTENT_HASH_COLUMNS = ("high", "low")
_MEMBER_DTYPE = np.dtype(
    [("node", np.int64), ("signs", np.uint64, len(_SKETCH_COLUMNS))]
)
# A task buckets this many nodes at a time, and emits them in chunks of at most 1 / _CHUNKS_PER_BLOCK of a block.
_SORT_BATCH_ROWS = 1 << 18
_CHUNKS_PER_BLOCK = 16
# Number of members of a block that are compared with the other block at a time.
_STRIPE_ROWS = 64


@dataclass(frozen=True)
class SignHashing:
    """LSH with ``tables`` hash tables of ``bits`` sketch bits each. Pairs beyond Hamming distance ``radius`` are skipped."""

    bits: int
    tables: int
    radius: int
    seed: int = SEED

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int = SEED
    ) -> "SignHashing":
        """Scale the hash bits with the number of vectors, and add enough tables to keep the miss rate constant.

        A tenth of the miss rate is budgeted for pairs beyond the radius.
        """
        bits = max(MIN_BITS, math.ceil(math.log2(max(1, num_vectors / BUCKET_ROWS))))
        flip_prob = math.acos(min_cosine) / math.pi
        sketch_bits = _SKETCH_BITS
        # For each Hamming distance: its probability for a pair at the threshold, and the bucket collision probability.
        distance_prob = np.array(
            [
                math.comb(sketch_bits, n)
                * flip_prob**n
                * (1 - flip_prob) ** (sketch_bits - n)
                for n in range(sketch_bits + 1)
            ]
        )
        collision_prob = np.array(
            [
                math.comb(sketch_bits - n, bits) / math.comb(sketch_bits, bits)
                for n in range(sketch_bits + 1)
            ]
        )
        in_radius = np.cumsum(distance_prob[::-1])[::-1] > miss_rate / 10
        tables = next(
            n
            for n in count(1)
            if distance_prob[in_radius] @ (1 - collision_prob[in_radius]) ** n
            <= 0.9 * miss_rate
        )
        return cls(bits, tables, int(in_radius.sum()) - 1, seed)

    @cached_property
    def masks(self) -> np.ndarray:
        """One bitmask per table, selecting the sketch bits that form its hash."""
        selected_bits = np.tile(np.arange(_SKETCH_BITS) < self.bits, (self.tables, 1))
        return np.packbits(
            np.random.default_rng(self.seed).permuted(selected_bits, axis=1), axis=1
        ).view(np.uint64)

    def buckets(self, sketches: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each sketch in the given table."""
        mask_words = enumerate(self.masks[table].tolist())
        bit_positions = [
            (word, bit)
            for word, mask in mask_words
            for bit in range(64)
            if mask >> bit & 1
        ]
        return sum(
            (sketches[:, word] >> bit & 1).astype(np.int64) << shift
            for shift, (word, bit) in enumerate(bit_positions)
        )

    def new_pairs(
        self, left: np.ndarray, right: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of sketch pairs that are within the radius and did not collide in an earlier table."""
        distances = sum(
            np.bitwise_count(left_word[:, None] ^ right_word)
            for left_word, right_word in zip(left.T, right.T)
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= self.radius), len(right))
        for mask in self.masks[:table]:
            if not len(rows):
                break
            no_collision = ((left[rows] ^ right[columns]) & mask).any(axis=1)
            rows = rows[no_collision]
            columns = columns[no_collision]
        return rows, columns


def compute_sketches(vectors: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Return the packed sign bits of each vector's projections. Hyperplanes depend only on the seed and dimension."""
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], _SKETCH_BITS)
    )
    return np.packbits(normalize_rows(vectors) @ hyperplanes > 0, axis=1).view(
        np.uint64
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same non-null label, the same dimension, and a double-precision cosine
    similarity of at least ``min_cosine``. A row is never linked if its id is null or its vector is null, empty, all
    zeros or contains a null or non-finite value; it forms its own component and is kept. Duplicate rows are linked to
    each other. ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if the row has that id.
    """
    is_valid = (
        "vec_id is not null and label is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    # Use a 128-bit hash of the label and vector as the join key, so rows can join back to their group without the vector.
    content_hash = "named_struct('high', xxhash64(label, embedding), 'low', xxhash64(size(embedding), embedding, label))"
    hashed = embeddings.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"if({is_valid}, {content_hash}, null) as content",
    )
    all_rows = hashed.select("vec_id", "label", "embedding", "content.*")
    valid_vectors = all_rows.filter("high is not null")
    nodes = write_scratch_table(
        _build_sketch_nodes(valid_vectors, seed), "distinct-vectors"
    )

    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    lsh = SignHashing.sized_for(max_space_size, min_cosine, miss_rate, seed)
    candidates = write_scratch_table(
        _filter_candidate_members(_build_block_pairs(nodes, lsh, block_rows), lsh),
        "suspects",
    )
    candidate_flags = candidates.select(
        "node", F.lit(True).alias("is_suspect")
    ).distinct()
    nodes = write_scratch_table(
        nodes.join(candidate_flags, "node", "left").filter("is_suspect or copies > 1"),
        "repeated-vectors",
    )
    verified = write_scratch_table(
        _verify_candidates(
            candidates, nodes.filter("is_suspect"), valid_vectors, lsh, min_cosine
        ),
        "verified",
    )
    edges = verified.filter("root is not null").selectExpr("node as a", "root as b")
    groups = (
        with_component_ids(
            nodes.select("node", "first_id", "copies", *_CONTENT_HASH_COLUMNS), edges
        )
        .join(
            verified.groupBy("node").agg(F.sum("neighbours").alias("neighbours")),
            "node",
            "left",
        )
        .selectExpr(
            *_CONTENT_HASH_COLUMNS,
            "copies - 1 + coalesce(neighbours, 0) as n_links",
            "component_id",
        )
    )
    duplicate_groups = write_scratch_table(groups.filter("n_links > 0"), "groups")
    return (
        join_lookup(
            all_rows.select("vec_id", "high", "low"),
            duplicate_groups,
            ["high", "low"],
            "left",
            row_id="vec_id",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "coalesce(component_id, vec_id) as component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_sketch_nodes(vectors: DataFrame, seed: int) -> DataFrame:
    """Deduplicate to one ``node`` per label and vector, with its sketch, row count (``copies``) and ``first_id``.

    Nodes can only be linked within the same ``space``, a hash of the label and vector dimension.
    """
    ship_library(vectors.sparkSession)

    @F.arrow_udf(", ".join(f"{column} long" for column in _SKETCH_COLUMNS))
    def sketch(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        sketches = np.empty((len(embeddings), len(_SKETCH_COLUMNS)), np.uint64)
        for dim in np.unique(dims):
            has_dim = dims == dim
            sketches[has_dim] = compute_sketches(
                embeddings.filter(has_dim).flatten().to_numpy().reshape(-1, dim), seed
            )
        return pa.StructArray.from_arrays(
            list(sketches.view(np.int64).T), _SKETCH_COLUMNS
        )

    sketched = vectors.withColumns(
        {
            "space": F.xxhash64("label", F.size("embedding")),
            "sketch": sketch("embedding"),
        }
    )
    deduplicated = (
        sketched.select("*", "sketch.*")
        .groupBy(*_CONTENT_HASH_COLUMNS, "space")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.min(column).alias(column) for column in _SKETCH_COLUMNS),
        )
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _build_block_pairs(
    nodes: DataFrame, lsh: SignHashing, block_rows: int
) -> DataFrame:
    """Return the packed members of each bucket, with one row per block ``pair`` for buckets over ``block_rows``."""
    chunks = _pack_bucket_chunks(nodes, lsh, math.ceil(block_rows / _CHUNKS_PER_BLOCK))
    bucket_keys = ["space", "hash_table", "bucket"]
    oversized_buckets = (
        chunks.groupBy(*bucket_keys)
        .agg(F.ceil(F.sum("size") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        join_lookup(
            chunks,
            write_scratch_table(oversized_buckets, "crowded-buckets"),
            bucket_keys,
            "left",
            row_id="parcel",
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(parcel), blocks) as block",
            "explode(sequence(0L, blocks - 1)) as partner",
        )
        .selectExpr(
            "*", "least(block, partner) as one", "greatest(block, partner) as other"
        )
        # Repartition first to skip map-side aggregation, which can't shrink the already packed chunks.
        .repartition(*bucket_keys, "one", "other")
        .groupBy(*bucket_keys, "one", "other")
        .agg(
            F.expr("listagg(members) filter (where block = one) as firsts"),
            F.expr("listagg(members) filter (where block != one) as seconds"),
        )
        .filter("firsts is not null and (one = other or seconds is not null)")
        .select(
            F.monotonically_increasing_id().alias("pair"),
            "hash_table",
            "firsts",
            "seconds",
        )
    )


def _pack_bucket_chunks(
    nodes: DataFrame, lsh: SignHashing, chunk_rows: int
) -> DataFrame:
    """Group each task's nodes and sketches by table and bucket, packed into ``members`` chunks of ``size`` nodes."""

    def bucket_batch(batch: pa.RecordBatch) -> Batches:
        members = np.empty(len(batch), _MEMBER_DTYPE)
        members["node"], members["signs"] = batch["node"], _extract_signs(
            batch.to_struct_array()
        )
        spaces, node_space_index = np.unique(batch["space"], return_inverse=True)
        for table in range(lsh.tables):
            keys = node_space_index << lsh.bits | lsh.buckets(members["signs"], table)
            order = np.argsort(keys, kind="stable")
            keys, sorted_members = keys[order], members[order]
            starts = np.flatnonzero(
                (np.diff(keys, prepend=-1) != 0)
                | (np.arange(len(keys)) % chunk_rows == 0)
            )
            offsets = np.append(starts, len(keys)).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets * _MEMBER_DTYPE.itemsize),
                pa.py_buffer(sorted_members.tobytes()),
            ]
            space_index, bucket = np.divmod(keys[starts], 1 << lsh.bits)
            columns = [
                spaces[space_index],
                np.full(len(starts), table),
                bucket,
                sorted_members["node"][starts],
                np.diff(offsets),
            ]
            packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            yield pa.record_batch(
                [*columns, packed],
                ["space", "hash_table", "bucket", "parcel", "size", "members"],
            )

    def pack(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _SORT_BATCH_ROWS:
                yield from bucket_batch(pa.concat_batches(buffered))
                buffered = []
        yield from bucket_batch(pa.concat_batches(buffered)) if buffered else ()

    schema = "space long, hash_table long, bucket long, parcel long, size int, members binary"
    return map_batches(nodes.select("node", "space", *_SKETCH_COLUMNS), pack, schema)


def _filter_candidate_members(block_pairs: DataFrame, lsh: SignHashing) -> DataFrame:
    """Keep the members of each block pair that belong to at least one candidate pair, based on their sketches."""

    def prune(batches: Batches) -> Batches:
        for batch in batches:
            rows, nodes, second_block_flags = [], [], []
            for row, (table, *blocks) in enumerate(
                zip(batch["hash_table"], batch["firsts"], batch["seconds"])
            ):
                first_block, second_block = (
                    np.frombuffer(block.as_py() or b"", _MEMBER_DTYPE)
                    for block in blocks
                )
                members = np.concatenate([first_block, second_block])
                in_second_block = np.arange(len(members)) >= len(first_block)
                is_candidate = np.zeros(len(members), bool)
                for left, right in _iter_candidate_pairs(
                    members["signs"], in_second_block, lsh, table.as_py()
                ):
                    is_candidate[left] = is_candidate[right] = True
                rows.append(np.full(is_candidate.sum(), row))
                nodes.append(members["node"][is_candidate])
                second_block_flags.append(in_second_block[is_candidate])
            pair_keys = batch.select(["pair", "hash_table"]).take(np.concatenate(rows))
            columns = [
                *pair_keys.columns,
                np.concatenate(nodes),
                np.concatenate(second_block_flags),
            ]
            yield pa.record_batch(columns, [*pair_keys.column_names, "node", "second"])

    return map_batches(
        block_pairs, prune, "pair long, hash_table long, node long, second boolean"
    )


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    vectors: DataFrame,
    lsh: SignHashing,
    min_cosine: float,
) -> DataFrame:
    """Return the matching row count (``neighbours``) and spanning forest edge of each matched ``node`` per block pair."""
    node_keys = nodes.selectExpr("first_id as vec_id", *_CONTENT_HASH_COLUMNS, "node")
    candidate_vectors = join_lookup(
        vectors, node_keys, ["vec_id", *_CONTENT_HASH_COLUMNS], row_id="vec_id"
    )
    embeddings = (
        candidate_vectors.groupBy("node")
        .agg(F.first("embedding").alias("embedding"))
        .hint("merge")
    )
    block_pairs = (
        candidates.join(
            nodes.select("node", "copies", *_SKETCH_COLUMNS)
            .join(embeddings, "node")
            .hint("merge"),
            "node",
        )
        .groupBy("pair", "hash_table")
        .agg(
            F.collect_list(
                F.struct("node", *_SKETCH_COLUMNS, "second", "copies", "embedding")
            ).alias("members")
        )
    )

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(batch["members"], batch["hash_table"].to_pylist())
            yield pa.concat_batches(
                [
                    _find_member_edges(members.values, lsh, table, min_cosine)
                    for members, table in pairs
                ]
            )

    return map_batches(block_pairs, verify, "node long, neighbours long, root long")


def _iter_candidate_pairs(
    sketches: np.ndarray, in_second_block: np.ndarray, lsh: SignHashing, table: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield new candidate pairs stripe by stripe, within one block or across two if any row is ``in_second_block``."""
    order = np.argsort(in_second_block, kind="stable")
    sketches = np.asfortranarray(sketches[order])
    first_block_size = len(order) - int(in_second_block.sum())
    for start in range(0, first_block_size, _STRIPE_ROWS):
        right_start = first_block_size if first_block_size < len(order) else start
        rows, columns = lsh.new_pairs(
            sketches[start : min(start + _STRIPE_ROWS, first_block_size)],
            sketches[right_start:],
            table,
        )
        if (in_upper_triangle := start + rows < right_start + columns).any():
            yield order[start + rows[in_upper_triangle]], order[
                right_start + columns[in_upper_triangle]
            ]


def _extract_signs(members: pa.StructArray) -> np.ndarray:
    return np.column_stack([members.field(column) for column in _SKETCH_COLUMNS]).view(
        np.uint64
    )


def _find_member_edges(
    members: pa.StructArray, lsh: SignHashing, table: int, min_cosine: float
) -> pa.RecordBatch:
    in_second_block = members.field("second").to_numpy(zero_copy_only=False)
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    num_members = len(members)
    unit_vectors = normalize_rows(
        members.field("embedding").flatten().to_numpy().reshape(num_members, -1)
    )
    neighbour_counts = np.zeros(num_members)
    forest = np.empty((2, 0), np.intp)
    for left, right in _iter_candidate_pairs(
        _extract_signs(members), in_second_block, lsh, table
    ):
        rows, pair_row_index = np.unique(left, return_inverse=True)
        is_match = (unit_vectors[rows] @ unit_vectors.T)[
            pair_row_index, right
        ] >= min_cosine
        left, right = left[is_match], right[is_match]
        neighbour_counts += np.bincount(left, copies[right], num_members) + np.bincount(
            right, copies[left], num_members
        )
        forest = spanning_forest_edges(*np.hstack([forest, (left, right)]), num_members)
    roots = nodes.copy()
    roots[forest[0]] = nodes[forest[1]]
    summary = {
        "node": nodes,
        "neighbours": neighbour_counts.astype(np.int64),
        "root": pa.array(roots, mask=roots == nodes),
    }
    return pa.record_batch(summary).filter(neighbour_counts > 0)

"""Align the output of two tokenizers on the same texts, for distillation and vocabulary transfer between models.

When a token from each side ends at the same byte offset, the two form a link and end an alignment group. Each task runs
entirely in Arrow: id lists are flattened with their parent indices, a segmented cumulative sum gives each token's end
offset, a hash join on document and end offset finds the links, and ``group_by`` counts them. Spark merges the partial
counts.

In every link, one token's bytes are a suffix of the other's. The number of distinct linked pairs is therefore bounded
by roughly the total byte size of the vocabularies, regardless of corpus size, so their counts are safe to broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.columns import select_id_and_text
from closebell.llm.tasks import (
    Batches,
    slice_batches_by_size,
    map_batches,
    lengths_to_offsets,
)
from closebell.llm.tokenizer_pair import TokenizerPair
from closebell.sources.scratch import write_scratch_table

# Encode in larger batches, which contain more repeated words, and join in smaller ones, which fit in the CPU cache.
ENCODE_BATCH_BYTES = 2 << 20
JOIN_BATCH_BYTES = 128 << 10
# A task merges its partial counts once it has buffered more than this many rows.
MAX_PENDING_COUNTS = 1 << 21

LINK_COLUMNS = ("link_a", "link_b", "link_times")
_ALIGNMENT_SCHEMA = ", ".join(
    [
        "doc_id long, n_a long, n_b long, n_groups long, groups string",
        *(f"{name} array<int>" for name in LINK_COLUMNS),
    ]
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


def align_documents(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` and links.

    Groups are serialized as ``a1,a2|b1;a3|b2,b3``. The ``link_a`` and ``link_b`` arrays hold the distinct linked id
    pairs, and ``link_times`` holds each pair's frequency in the text. A text that is null, empty or does not round-trip
    through both tokenizers gets zero counts, empty groups and no links. Long texts are aligned without splitting, and
    memory use grows only with that text's length. Null ids and duplicate rows are preserved. No shuffle is required.
    """
    tokenizers_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizers)

    def align_partition(batches: Batches) -> Batches:
        vocabs = tokenizers_bc.value.spellings
        id_strings = _build_id_strings(max(map(len, vocabs)))
        for batch in slice_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            prefixed_texts = pc.binary_join_element_wise(
                "", batch["text"].cast(pa.string()), " "
            )
            columns = [
                batch["doc_id"],
                prefixed_texts.cast(pa.binary()),
                *tokenizers_bc.value.encode(prefixed_texts),
            ]
            encoded = pa.record_batch(columns, ["doc_id", "spaced", "a", "b"])
            sub_batches = slice_batches_by_size([encoded], "spaced", JOIN_BATCH_BYTES)
            yield pa.concat_batches(
                [
                    _align_batch(sub_batch, vocabs, id_strings)
                    for sub_batch in sub_batches
                ]
            )

    return map_batches(select_id_and_text(docs_df), align_partition, _ALIGNMENT_SCHEMA)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return each linked pair (``a``, ``b``) with its corpus-wide ``count`` and a ``best`` flag.

    ``best`` marks the most frequent pair for each ``b``, including ties. Those rows map B's vocabulary onto A's.
    """

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["a", "b"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.select(["a", "b", "count_sum"]).rename_columns(
            ["a", "b", "count"]
        )

    def count_partition(batches: Batches) -> Batches:
        partial_counts = []
        for batch in batches:
            ids_a, ids_b, frequencies = map(pc.list_flatten, batch.columns)
            partial_counts.append(
                pa.table(
                    {"a": ids_a, "b": ids_b, "count": frequencies.cast(pa.int64())}
                )
            )
            if sum(map(len, partial_counts[1:])) > MAX_PENDING_COUNTS:
                partial_counts = [merge_counts(partial_counts)]
        yield from merge_counts(partial_counts).to_batches() if partial_counts else ()

    partial_counts_df = map_batches(
        aligned_df.select(*LINK_COLUMNS), count_partition, "a int, b int, count long"
    )
    counts_df = partial_counts_df.groupBy("a", "b").agg(F.sum("count").alias("count"))
    return counts_df.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b"))
    )


def build_vocabulary_map(aligned_df: DataFrame) -> DataFrame:
    """Map each linked id ``b`` to its most frequent ``a``, with the pair's ``count`` and ``share`` of ``b``'s links.

    Ties are broken by the lowest id. The result can be used to initialise B's embeddings from A's.
    """
    return (
        count_links(aligned_df)
        .groupBy("b")
        .agg(
            F.min(F.when(F.col("best"), F.col("a"))).alias("a"),
            F.max("count").alias("count"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
    )


def explode_group_spans(aligned_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Explode :func:`align_documents` output to one row per group, for projecting labels or losses between tokenizers.

    Each row has ``doc_id``, the zero-based group ``number``, the token ids ``a`` and ``b``, and the UTF-8 byte range
    ``[start, end)`` that both cover. Offsets exclude the prefix space, so a document's first span can be empty.
    Documents without tokens produce no rows, and duplicate rows produce duplicate groups. No shuffle is required.
    """
    tokenizers_bc = aligned_df.sparkSession.sparkContext.broadcast(tokenizers)

    def explode_partition(batches: Batches) -> Batches:
        token_lengths = pc.binary_length(tokenizers_bc.value.spellings[0]).to_numpy()
        for batch in slice_batches_by_size(batches, "groups"):
            groups = pc.split_pattern(batch["groups"].cast(pa.string()), ";")
            sides, doc_indices = (
                pc.split_pattern(groups.flatten(), "|"),
                pc.list_parent_indices(groups).to_numpy(),
            )
            ids_a, ids_b = (
                pc.split_pattern(pc.list_element(sides, side), ",").cast(
                    pa.list_(pa.int32())
                )
                for side in (0, 1)
            )
            byte_offsets = lengths_to_offsets(
                token_lengths[ids_a.flatten().to_numpy()]
            )[ids_a.offsets.to_numpy()]
            first_group = groups.offsets.to_numpy()[doc_indices]
            starts, ends = (
                np.maximum(offsets - byte_offsets[first_group] - 1, 0)
                for offsets in (byte_offsets[:-1], byte_offsets[1:])
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                np.arange(len(doc_indices)) - first_group,
                ids_a,
                ids_b,
                starts,
                ends,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "number", "a", "b", "start", "end"]
            )

    non_empty_df = aligned_df.select("doc_id", "groups").filter(F.col("groups") != "")
    return map_batches(
        non_empty_df,
        explode_partition,
        "doc_id long, number long, a array<int>, b array<int>, start long, end long",
    )


def score_alignments(aligned_df: DataFrame) -> DataFrame:
    """Replace the link columns from :func:`align_documents` with scores based on corpus-wide link frequencies.

    ``n_links`` is the document's number of links, ``n_best`` is how many of them :func:`count_links` flags as best, and
    ``count_sum`` is the sum of their corpus-wide counts. Duplicate rows are all counted. The input is materialized
    first so that texts are tokenized only once.
    """
    materialized_df = write_scratch_table(aligned_df, "alignments")
    link_counts_bc = materialized_df.sparkSession.sparkContext.broadcast(
        count_links(materialized_df).toArrow().combine_chunks()
    )

    def score_partition(batches: Batches) -> Batches:
        link_counts = link_counts_bc.value
        pair_keys = _pack_pair_keys(link_counts["a"], link_counts["b"]).combine_chunks()
        weights = [link_counts[name].to_numpy() for name in ("best", "count")]
        for batch in batches:
            ids_a, ids_b, frequencies = (
                pc.list_flatten(batch[name]) for name in LINK_COLUMNS
            )
            pair_indices, frequencies = (
                pc.index_in(_pack_pair_keys(ids_a, ids_b), pair_keys).to_numpy(),
                frequencies.to_numpy(),
            )
            link_offsets = lengths_to_offsets(
                pc.list_value_length(batch["link_a"]).to_numpy()
            )
            link_scores = [
                frequencies,
                *(frequencies * weight[pair_indices] for weight in weights),
            ]
            passthrough = batch.drop_columns(LINK_COLUMNS)
            doc_scores = [
                pa.array(np.diff(lengths_to_offsets(scores)[link_offsets]))
                for scores in link_scores
            ]
            yield pa.record_batch(
                [*passthrough.columns, *doc_scores],
                [*passthrough.column_names, *_SCORE_COLUMNS],
            )

    output_template_df = materialized_df.drop(*LINK_COLUMNS).withColumns(
        dict.fromkeys(_SCORE_COLUMNS, F.lit(None).cast("long"))
    )
    return map_batches(
        materialized_df, score_partition, output_template_df.schema.toDDL()
    )


def _align_batch(
    encoded: pa.RecordBatch, vocabs: tuple[pa.Array, pa.Array], id_strings: pa.Array
) -> pa.RecordBatch:
    sides = list(zip("ab", vocabs))
    is_usable = pc.greater(pc.binary_length(encoded["spaced"]), 1)
    for side, vocab in sides:
        decoded = _concat_string_runs(
            vocab.take(pc.list_flatten(encoded[side])),
            pc.list_value_length(encoded[side]),
        )
        is_usable = pc.and_(is_usable, pc.equal(decoded, encoded["spaced"]))
    ids_a, ids_b = (_clear_unusable_ids(is_usable, encoded[side]) for side in "ab")
    tokens_a, tokens_b = (
        _build_token_table(ids, vocab, side)
        for ids, (side, vocab) in zip((ids_a, ids_b), sides)
    )

    links = tokens_a.join(
        tokens_b, ["doc", "end"], join_type="inner", use_threads=False
    )
    pair_counts = (
        links.group_by(["doc", "a", "b"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("doc")
    )
    link_offsets = np.searchsorted(
        pair_counts["doc"].to_numpy(), np.arange(len(encoded) + 1)
    )
    link_values = (
        pair_counts[name].cast(pa.int32()).combine_chunks()
        for name in ("a", "b", "count_all")
    )

    n_a, n_b = (pc.list_value_length(ids).cast(pa.int64()) for ids in (ids_a, ids_b))
    group_ends_a, group_ends_b = (
        _sort_group_ends(links[f"place_{side}"]) for side in "ab"
    )
    n_groups = np.diff(
        np.searchsorted(group_ends_a, lengths_to_offsets(n_a.to_numpy()))
    )
    string_indices = _group_id_string_indices(
        tokens_a["a"].to_numpy(), group_ends_a, tokens_b["b"].to_numpy(), group_ends_b
    )
    columns = [encoded["doc_id"], n_a, n_b, pa.array(n_groups)]
    columns.append(
        pc.ascii_rtrim(
            _concat_string_runs(id_strings.take(string_indices), pc.add(n_a, n_b)), ";"
        )
    )
    columns += [
        pa.ListArray.from_arrays(link_offsets, values) for values in link_values
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", *LINK_COLUMNS]
    )


def _clear_unusable_ids(is_usable: pa.BooleanArray, ids: pa.ListArray) -> pa.ListArray:
    return (
        pc.if_else(is_usable, ids, pa.scalar([], ids.type))
        if is_usable.false_count
        else ids
    )


def _build_token_table(ids: pa.ListArray, vocab: pa.BinaryArray, side: str) -> pa.Table:
    """Return one row per token: document index, end byte offset in the document, id and position in the batch."""
    flat_ids = pc.list_flatten(ids)
    doc_indices = pc.list_parent_indices(ids).cast(pa.int32())
    cumulative_bytes = pc.cumulative_sum(pc.binary_length(vocab).take(flat_ids))
    doc_token_offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
    doc_byte_offsets = pa.concat_arrays(
        [pa.array([0], cumulative_bytes.type), cumulative_bytes]
    ).take(doc_token_offsets)
    ends = pc.subtract(cumulative_bytes, doc_byte_offsets.take(doc_indices))
    positions = np.arange(len(flat_ids), dtype=np.int32)
    return pa.table(
        {"doc": doc_indices, "end": ends, side: flat_ids, f"place_{side}": positions}
    )


def _sort_group_ends(positions: pa.ChunkedArray) -> np.ndarray:
    """Sort the positions of the tokens that end a group, since the join does not preserve row order."""
    return np.flatnonzero(np.bincount(positions.to_numpy()))


def _group_id_string_indices(
    ids_a: np.ndarray,
    group_ends_a: np.ndarray,
    ids_b: np.ndarray,
    group_ends_b: np.ndarray,
) -> np.ndarray:
    """Return each token's index into :func:`_build_id_strings`, ordered by group with A's tokens before B's."""
    group_sizes = np.column_stack(
        [np.diff(group_ends, prepend=-1) for group_ends in (group_ends_a, group_ends_b)]
    )
    is_side_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    string_indices = np.empty(len(is_side_a), np.int32)
    for ids, group_ends, side_mask, delimiter_index in (
        (ids_a, group_ends_a, is_side_a, 1),
        (ids_b, group_ends_b, ~is_side_a, 2),
    ):
        side_indices = 3 * ids
        side_indices[group_ends] += delimiter_index
        string_indices[np.flatnonzero(side_mask)] = side_indices
    return string_indices


def _build_id_strings(vocab_size: int) -> pa.StringArray:
    """Format each id once per trailing delimiter: ``,`` within a side, ``|`` after side A and ``;`` after a group."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in ",|;"
        ]
    )


def _concat_string_runs(strings: pa.Array, run_lengths: pa.Array) -> pa.Array:
    """Concatenate each run of consecutive strings. The data is already contiguous, so only the offsets are rebuilt."""
    _, offsets_buffer, data_buffer = strings.buffers()
    run_offsets = np.frombuffer(offsets_buffer, np.int32, len(strings) + 1)[
        lengths_to_offsets(run_lengths.to_numpy())
    ]
    return pa.Array.from_buffers(
        strings.type, len(run_lengths), [None, pa.py_buffer(run_offsets), data_buffer]
    )


def _pack_pair_keys(ids_a: pa.Array, ids_b: pa.Array) -> pa.Array:
    return pc.add(pc.shift_left(ids_a.cast(pa.int64()), 32), ids_b.cast(pa.int64()))

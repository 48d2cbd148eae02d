"""Deduplicate blocks of lines across documents by aligning each document with earlier ones.

Candidate pairs are generated from anchor lines, the rarest lines of any potentially shared block. An anchor is either
long enough to be a block by itself, or a short line whose document frequency is no higher than that of an adjacent
shared line. Frequencies are only compared between adjacent lines, so results depend on neither the corpus size nor the
number of copies. Each anchor pairs a document only with the first document containing it, so the number of pairs is
linear in the line count rather than quadratic in the group size. Pairs are aligned by patience diff on line hashes,
and the text is shuffled only once, at the end.
Very long documents are split into overlapping sections, which limits the cost of a pair to that of two sections.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.columns import select_id_and_text, let, sanitize_text
from closebell.llm.patience import find_common_blocks
from closebell.llm.tasks import Batches, map_batches
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import write_scratch_table

# Shorter common blocks are kept, because unrelated texts share them by chance.
MIN_BLOCK_CHARS = 30
# Section stride and overlap, in lines. The overlap allows a block to be measured across a section boundary.
SECTION_LINES = 512
OVERLAP_LINES = 64

_SECTION_KEY = ("doc_id", "text_hash", "start")
_SOURCE_KEY = ("source_id", "source_start")
_BLOCK_COLUMNS = (
    "doc_id",
    "text_hash",
    "first_line",
    "n_lines",
    "source_id",
    "source_line",
)


def find_duplicate_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return one row per block of lines that duplicates a block in an earlier document.

    The ``n_lines`` lines from ``first_line`` of the document identified by ``doc_id`` and ``text_hash`` match those
    from ``source_line`` of the document with the smaller id ``source_id``. Lines are 0-indexed, split on line feeds
    and compared after trimming whitespace. Blocks may overlap. Each block has at least ``min_block_chars`` characters
    or spans both texts entirely.
    """
    sections = write_scratch_table(_hash_sections(docs), "outlines")
    pairs = write_scratch_table(
        _find_candidate_pairs(sections, min_block_chars), "overlaps"
    )
    sources = sections.select("doc_id", "start", "hashes").toDF(*_SOURCE_KEY, "source")
    section_pairs = join_lookup(
        pairs.join(sections, list(_SECTION_KEY)),
        sources,
        _SOURCE_KEY,
        row_id="doc_id, start",
    )

    def align_pairs(batches: Batches) -> Batches:
        for batch in batches:
            blocks = [
                block
                for row in range(len(batch))
                for block in _align_section_pair(batch, row, min_block_chars)
            ]
            yield pa.RecordBatch.from_pylist(
                blocks, pa.schema(dict.fromkeys(_BLOCK_COLUMNS, pa.int64()))
            )

    return map_batches(
        section_pairs, align_pairs, ", ".join(f"{name} long" for name in _BLOCK_COLUMNS)
    )


def remove_duplicate_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove the blocks found by :func:`find_duplicate_blocks` from each document.

    Returns ``doc_id``, the deduplicated ``text``, ``n_removed_lines`` and ``source_ids`` for every input row.

    A block is kept in the document with the smallest id, and an exact copy is reduced to an empty string. Rows with
    null or blank text or a null id are unchanged. Rows that share an id are not deduplicated against each other, so
    duplicate rows get identical results. Repeats within a document are removed only if an earlier document also
    contains them.
    """
    return _apply_block_removals(docs.select("doc_id", "text"), min_block_chars).drop(
        "row"
    )


def deduplicate_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Deduplicate like :func:`remove_duplicate_blocks`, keeping all input columns and dropping rows it makes blank."""
    edited = _apply_block_removals(docs, min_block_chars).filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return edited.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _hash_sections(docs: DataFrame) -> DataFrame:
    """Split each distinct document into sections, each with a ``start`` line and per-line ``hashes`` and ``sizes``."""

    def split_sections(lines: Column) -> Column:
        def hash_section(start: Column) -> Column:
            section = F.slice(lines, start + 1, SECTION_LINES + OVERLAP_LINES)
            hashes = F.transform(section, lambda line: F.xxhash64(line))
            sizes = F.transform(section, F.length)
            return F.struct(
                start.alias("start"), hashes.alias("hashes"), sizes.alias("sizes")
            )

        last_start = F.greatest(F.size(lines) - OVERLAP_LINES - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_start, F.lit(SECTION_LINES)), hash_section
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    valid_docs = select_id_and_text(docs).filter(
        F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S")
    )
    hashed = valid_docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        let(trimmed, split_sections).alias("sections"),
    )
    return hashed.select("doc_id", "text_hash", F.inline_outer("sections")).distinct()


def _find_candidate_pairs(sections: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each section with the first section of an earlier document to contain each anchor line or its full text."""
    non_blank_expr = "filter(arrays_zip(hashes, sizes), own -> own.sizes > 0)"
    # Treat the full text as an extra line that always qualifies as a block and is not adjacent to any real line.
    full_text_expr = (
        f"struct(xxhash64(hashes) as line, {min_block_chars} as chars, -2 as ordinal)"
    )
    indexed_expr = f"transform({non_blank_expr}, (own, index) -> struct(own.hashes line, own.sizes chars, index ordinal))"
    lines = sections.selectExpr(
        *_SECTION_KEY, f"inline(array_append({indexed_expr}, {full_text_expr}))"
    )
    distinct_lines_expr = f"explode(array_append(array_distinct({non_blank_expr}.hashes), xxhash64(hashes))) as line"
    shared_lines = write_scratch_table(
        sections.selectExpr(
            "struct(doc_id as source_id, start as source_start) as holder",
            distinct_lines_expr,
        )
        .groupBy("line")
        .agg(F.count("*").alias("holders"), F.min("holder").alias("first"))
        .filter("holders > 1")
        .select("line", "holders", "first.*"),
        "shared-lines",
    )
    duplicates = join_lookup(
        lines, shared_lines, ["line"], row_id="doc_id, start"
    ).filter("source_id < doc_id")

    def is_as_rare_as_neighbour(step: int) -> Column:
        neighbour = F.lead(F.struct("ordinal", "holders"), step).over(
            Window.partitionBy(*_SECTION_KEY).orderBy("ordinal")
        )
        return (neighbour["ordinal"] == F.col("ordinal") + step) & (
            F.col("holders") <= neighbour["holders"]
        )

    is_anchor = (
        (F.col("chars") >= min_block_chars)
        | is_as_rare_as_neighbour(-1)
        | is_as_rare_as_neighbour(1)
    )
    return (
        duplicates.withColumn("is_anchor", is_anchor)
        .filter("is_anchor")
        .select(*_SECTION_KEY, *_SOURCE_KEY)
        .distinct()
    )


def _align_section_pair(
    pairs: pa.RecordBatch, row: int, min_block_chars: int
) -> Iterator[dict]:
    pair = {name: pairs[name][row].as_py() for name in (*_SECTION_KEY, *_SOURCE_KEY)}
    target, sizes, source = (
        pairs[name][row].values.to_numpy().tolist()
        for name in ("hashes", "sizes", "source")
    )
    for target_idx, source_idx, length in find_common_blocks(source, target):
        if sum(
            sizes[target_idx : target_idx + length]
        ) >= min_block_chars or length == len(target) == len(source):
            span = {
                "first_line": pair["start"] + target_idx,
                "n_lines": length,
                "source_line": pair["source_start"] + source_idx,
            }
            yield pair | span


def _apply_block_removals(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each input ``row`` as a struct, with its deduplicated ``text`` and removal metadata."""
    edits = write_scratch_table(
        find_duplicate_blocks(docs, min_block_chars)
        .selectExpr(
            "*",
            "explode(sequence(int(first_line), int(first_line + n_lines - 1))) as removed",
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set("removed").alias("removed"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        ),
        "edits",
    )
    keyed = docs.select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.struct("*").alias("row"),
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda index: F.get(lines, index))
        )

    deduplicated_text = let(
        F.split(sanitize_text("row.text"), "\n"), join_remaining_lines
    )
    # Never broadcast the edits: they grow with the corpus, and their compressed size understates their arrays.
    return keyed.join(edits.hint("merge"), ["doc_id", "text_hash"], "left").select(
        "row",
        "doc_id",
        F.when(F.col("removed").isNotNull(), deduplicated_text)
        .otherwise(F.col("row.text"))
        .alias("text"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        F.coalesce("source_ids", F.array().cast("array<bigint>")).alias("source_ids"),
    )

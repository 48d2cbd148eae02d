"""Turn raw documents into packed training sequences: language ID, quality filtering, line dedup, near-dedup, packing.

Each stage takes the session, the previous stage's output and the table directory. All stages but the last preserve
their input columns, regardless of name. Every stage processes texts without truncation and returns an empty
DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import language_id, line_dedup, packing, quality, simhash
from closebell.llm.chunk_cache import resolve_tokenizer_path
from closebell.llm.queries import (
    PACKING_END_ID,
    WORD_TOKENIZER,
    read_labels,
    read_table,
)
from closebell.llm.token_ids import DocumentEncoder
from closebell.sources.scratch import write_scratch_table

log = logging.getLogger(__name__)

# Log a warning when a stage keeps less than this fraction of its input documents.
KEEP_RATE_WARNING_THRESHOLD = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels in ``docs`` and drop documents that match no known language.

    Texts that are null, empty or contain no letters are dropped. Texts that are ambiguous or tied between two
    languages are kept, and duplicate rows get the same result. If no document is labelled, the whole corpus is
    treated as one language.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        model = language_id.fit_language_model(
            docs.withColumn("lang", F.lit("unlabelled"))
        )
    return language_id.filter_known_languages(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those marked as good in the ``labels`` table.

    Null and empty texts count as short. The score threshold is inclusive, and duplicate rows get the same result. A
    language with no documents labelled good is dissimilar to the trusted set, so its documents are dropped.
    """
    trusted_df = quality.select_trusted_documents(docs, read_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, trusted_df))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in an earlier document, drop documents left empty, and recompute ``n_chars``.

    Null or blank texts and rows without an ID pass through. Rows sharing an ID are not deduplicated against each other.
    """
    return line_dedup.deduplicate_blocks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash over 3-word shingles, Hamming distance <= 3).

    Null and blank texts all have fingerprint zero and form one cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position, token IDs and their CRC-32.

    Null or empty texts yield only the end token, long texts are split into chunks, and duplicate rows are all packed.
    """
    chunks_df = packing.pack_documents(
        docs, DocumentEncoder(resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch directory.

    Each filter stage logs its keep rate, because a subset of the corpus that the labels don't cover can be dropped
    entirely.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    input_count = docs.count()
    for name, stage in filter_stages:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
        output_count = docs.count()
        level = (
            logging.WARNING
            if output_count < KEEP_RATE_WARNING_THRESHOLD * input_count
            else logging.INFO
        )
        log.log(
            level,
            "%s kept %d of %d documents (%.1f%%)",
            name,
            output_count,
            input_count,
            100 * output_count / max(input_count, 1),
        )
        input_count = output_count
    return write_scratch_table(last_stage(spark, docs, sf_dir), last_name)

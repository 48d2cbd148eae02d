"""Entry points that run each corpus operator on a folder of tables with its production parameters.

The folder contains ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as ``<name>.parquet`` and is
never modified. Results contain digests in place of token ids or payloads, so that two runs are easy to compare.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import (
    bpe_automaton,
    language_id,
    line_dedup,
    packing,
    quality,
    quality_classifier,
    token_alignment,
    token_shards,
    warc,
)
from closebell.llm.chunk_cache import resolve_tokenizer_path
from closebell.llm.embedding_dedup import group_similar_embeddings
from closebell.llm.lexical_search import search_documents
from closebell.llm.main_text import extract_main_text
from closebell.llm.simhash import group_by_simhash
from closebell.llm.token_ids import DocumentEncoder
from closebell.llm.tokenizer_pair import TokenizerPair
from closebell.sources import filesystem
from closebell.sources.literals import create_literal_df
from closebell.sources.scratch import new_folder, write_scratch_table

log = logging.getLogger(__name__)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PACKING_END_ID = 1
SHARD_END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the folder, inferring the schema from its files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the optional quality labels. If they are missing, return an empty table, so only the base rules apply."""
    if filesystem.exists(spark, f"{folder}/labels.parquet"):
        return read_table(spark, folder, "labels")
    log.warning("%s has no labels, so no text is trusted", folder)
    return create_literal_df(spark, "doc_id long, quality int")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through the BPE automaton; return its token count and SHA-256 of ids and decoded text."""
    tokenizer = bpe_automaton.ByteLevelBpe(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    )
    return bpe_automaton.encode_documents(
        read_table(spark, folder, "documents"), tokenizer, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the quarter of documents marked ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def pack_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; return each piece's position and the CRC-32 of its ids."""

    def with_digests(pieces: DataFrame) -> DataFrame:
        return pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )

    encoder = DocumentEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), PACKING_END_ID
    )
    return packing.pack_documents(
        read_table(spark, folder, "documents"), encoder, reduce=with_digests
    )


def store_token_shards(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token shards, and read back each document's start offset, length and CRC-32."""
    target = target or new_folder(spark, "token-shards")
    encoder = DocumentEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), SHARD_END_ID
    )
    token_shards.write_token_shards(
        read_table(spark, folder, "documents"), encoder, target
    )
    stored_df = token_shards.read_token_shards(spark, target)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that occur in earlier documents; return each remaining text and its source documents."""
    return line_dedup.remove_duplicate_blocks(read_table(spark, folder, "documents"))


def dedup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group each label's vectors at a cosine similarity of at least 0.93, and mark one to keep per group."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"))


def dedup_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group at a Hamming distance of at most 3."""
    groups_df = group_by_simhash(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def archive_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, and read back each record's payload size, digest, type and referenced original."""
    target = target or new_folder(spark, "web-archives")
    warc.write_warc(read_table(spark, folder, "pages"), target)
    records_df = warc.read_warc(spark, target)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using documents labelled good as the trusted set."""
    docs = read_table(spark, folder, "documents")
    trusted_df = quality.select_trusted_documents(docs, read_labels(spark, folder))
    return quality.evaluate_quality(docs, quality.fit_quality_model(docs, trusted_df))


def classify_quality(
    spark: SparkSession, folder: str, max_trusted: int = quality.MAX_TRUSTED_DOCS
) -> DataFrame:
    """Score each document's quality, excluding the labels of the third of documents marked ``held_out`` from training.

    All documents form the unlabelled set, and up to ``max_trusted`` documents labelled good form the trusted set.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    features_df = write_scratch_table(
        quality_classifier.extract_document_features(
            read_table(spark, folder, "documents")
        ),
        "traits",
    )
    trusted_df = quality.select_trusted_documents(
        features_df, read_labels(spark, folder).filter(~held_out), max_trusted
    )
    model = quality_classifier.fit_quality_classifier(
        write_scratch_table(trusted_df, "trusted-traits"), features_df
    )
    scored_df = quality_classifier.score_documents(features_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def align_tokenizers(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document; return its token, group and link counts and the SHA-256 of its groups."""
    pair = TokenizerPair(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers),
        resolve_tokenizer_path(PIECE_TOKENIZER, tokenizers),
    )
    aligned_df = token_alignment.align_documents(
        read_table(spark, folder, "documents"), pair
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored_df = token_alignment.score_alignments(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, with their ranks and scores."""
    return search_documents(
        read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents")
    )

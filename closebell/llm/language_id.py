"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. For each bit, a naive Bayes classifier on hashed character n-grams separates the
languages with that bit set from the rest. The predicted language is the one whose codeword minimizes the exponential
loss over the classifiers' margins, with each bit weighted by its training accuracy for that language. See Escalera,
Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).

An extra common bit is set in every codeword, and its classifier separates all languages from noise. A text without
this bit is far from every codeword and so is unknown, whereas a text between two similar languages is ambiguous but
known.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.columns import sanitize_text
from closebell.llm.tasks import (
    Batches,
    slice_batches_by_size,
    map_batches,
    ship_library,
)
from closebell.operators.skew import join_codes
from closebell.sources.literals import create_literal_df
from closebell.sources.scratch import write_scratch_table

UNDETERMINED = "und"
# Approximate training sample size per language; more documents don't improve the n-gram frequency estimates.
DOCS_PER_LANGUAGE = 20_000
# Predictions scoring below this threshold are flagged as ambiguous.
MIN_SCORE = 0.25
# Maximum codeword bits per doubling of the language count. Each bit adds 256 kB to the broadcast model.
BITS_PER_DOUBLING = 10
BUCKET_BITS = 16
MAX_NGRAM_LENGTH = 4
# Fraction of each distribution's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# Margins are the mean log odds over a text's n-grams plus this pseudocount, which shrinks them for very short texts.
NEUTRAL_NGRAMS = 16

_WINDOW_CHARS = 1 << 15
# A task flushes its partial counts once it has buffered this many languages.
_MAX_BUFFERED_LANGUAGES = 128
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(0x100)
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "known": pa.bool_(),
        "ambiguous": pa.bool_(),
    }
)


class Prediction(NamedTuple):
    """The predicted language, its relative lead over the runner-up, and whether the text resembles any known language."""

    language: str
    score: float
    known: bool


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. Arrays have a column per bit; ``log_odds`` has a row per bucket and a last column for the common bit."""

    languages: list[str]
    codewords: np.ndarray
    log_odds: np.ndarray
    bit_weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each classifier's margin (positive if it predicts the bit is set), with the common bit last."""
        log_odds_sum = np.zeros(self.log_odds.shape[1])
        ngram_count = NEUTRAL_NGRAMS
        for buckets in ngram_buckets(text):
            log_odds_sum += np.ones(len(buckets), np.float32) @ self.log_odds.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
        return log_odds_sum / ngram_count

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the lowest-loss language and its relative lead over the runner-up, breaking ties by name."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        losses = (self.bit_weights * np.exp(-self.codewords * margins)).sum(axis=1)
        best, runner_up = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], round(
            float(1 - losses[best] / losses[runner_up]), 6
        )

    def predict(self, text: str) -> Prediction:
        """Predict the language. Returns ``und`` (score 0, not known) if the text has no letters or the model is empty."""
        if not self.languages or not has_letter(text):
            return Prediction(UNDETERMINED, 0.0, False)
        margins = self.margins(text)
        return Prediction(*self.decode(margins[:-1]), known=bool(margins[-1] > 0))


def fit_language_model(
    labelled_docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Languages with more than ``docs_per_language`` rows are downsampled to about that size by a hash of the text, so
    the model doesn't depend on partitioning. Tasks count n-grams and per-bit predictions, and only the aggregates are
    collected to the driver. Any number of languages is supported.
    """
    examples = (
        labelled_docs.select(F.col("lang").cast("string"), sanitize_text())
        .toDF("lang", "text")
        .dropna(subset="lang")
    )
    sampling_rates = examples.groupBy("lang").agg(
        (docs_per_language / F.count("*")).alias("rate")
    )
    with_rates = join_codes(
        examples, write_scratch_table(sampling_rates, "languages"), "lang"
    )
    sample = with_rates.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("rate") * (1 << 40)
    ).drop("rate")

    counts = write_scratch_table(
        _count_cells_by_language(sample, 1 << BUCKET_BITS, ngram_buckets),
        "ngram-counts",
    )
    totals = dict(sorted(counts.groupBy("lang").sum("count").collect()))
    codewords = build_codebook(len(totals))
    model = LanguageModel(
        list(totals),
        codewords,
        _compute_log_odds(counts, totals, codewords),
        np.ones_like(codewords),
    )
    return _fit_bit_weights(model, sample) if len(totals) > 1 else model


def predict_language(
    spark: SparkSession, model: LanguageModel, min_score: float = MIN_SCORE
) -> Column:
    """Return a struct column of ``lang_pred``, ``score``, ``known`` and ``ambiguous``, computed from ``text`` only."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known boolean, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = (broadcast_model.value.predict(text.as_py()) for text in texts)
        return pa.array(
            [(*pred, pred.score < min_score or not pred.score) for pred in predictions],
            _PREDICTION_TYPE,
        )

    return predict(sanitize_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``ambiguous`` and ``known`` for every row, without a shuffle.

    Text that is null or has no letters is labelled ``und`` with score 0, ambiguous and not known. Ties are broken by
    language name. Null ids and duplicate rows pass through, and long texts are processed in windows of bounded size.
    """
    predictions = docs.select(
        "doc_id",
        predict_language(docs.sparkSession, model, min_score).alias("prediction"),
    )
    return predictions.select(
        "doc_id",
        *(
            f"prediction.{name}"
            for name in ("lang_pred", "score", "ambiguous", "known")
        ),
    )


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that :func:`identify_languages` marks as known, unchanged, even if they are ambiguous."""
    return docs.filter(predict_language(docs.sparkSession, model)["known"])


def build_codebook(num_languages: int) -> np.ndarray:
    """Build codewords of 1 and -1 from the rows of a Hadamard matrix.

    Up to six languages use an exhaustive code, with one bit per binary split. Up to 32 use all columns, so any two
    codewords differ in over half of the bits. Beyond that, columns are chosen greedily to separate the closest codewords.
    """
    rows = (
        [(1 << index) >> 1 for index in range(num_languages)]
        if num_languages <= 6
        else list(range(num_languages))
    )
    index_bits = max(rows, default=0).bit_length()
    columns = np.arange(1, 1 << index_bits)
    if len(columns) > BITS_PER_DOUBLING * index_bits:
        columns = _select_separating_columns(columns, BITS_PER_DOUBLING * index_bits)
    return 1.0 - 2 * _parities(np.array(rows, np.int64), columns)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams of the lowercased, single-spaced words, in bounded-size arrays."""
    normalized = b" ".join(
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
    ).decode()
    code_points = np.frombuffer(
        f" {normalized} ".ljust(len(normalized) + 1 + MAX_NGRAM_LENGTH, "\0").encode(
            "utf-32-le"
        ),
        "<u4",
    )
    for start in range(0, len(normalized) + 2, _WINDOW_CHARS):
        end = min(start + _WINDOW_CHARS, len(normalized) + 2)
        hashes = [np.uint32(1)]
        for offset in range(MAX_NGRAM_LENGTH):
            hashes.append(
                (hashes[-1] + code_points[start + offset : end + offset])
                * _HASH_MULTIPLIER
            )
        yield np.concatenate(hashes[1:]) >> 32 - BUCKET_BITS


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _parities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows[:, None] & columns) & 1


def _select_separating_columns(row_xors: np.ndarray, num_columns: int) -> np.ndarray:
    """Select columns greedily. The code is linear, so the distance between two rows is that of their XOR from row 0."""
    rng = np.random.default_rng(0)
    distances = np.zeros(len(row_xors))
    selected = []
    for _ in range(num_columns):
        candidates = rng.choice(row_xors, 32)
        distance_gains = _parities(row_xors, candidates)
        best = np.argmax(np.exp(distances.min() - distances) @ distance_gains)
        selected.append(candidates[best])
        distances += distance_gains[:, best]
    return np.array(selected)


def _compute_log_odds(
    counts: DataFrame, totals: dict[str, int], codewords: np.ndarray
) -> np.ndarray:
    """Compute log odds per bucket and bit. Spark sums frequencies per bit, so no per-language counts are collected."""
    has_bit = np.column_stack([codewords > 0, np.ones(len(totals), bool)])
    records = (
        {"lang": name, "total": totals[name], "bits": bits}
        for name, bits in zip(totals, has_bit.tolist())
    )
    languages = create_literal_df(
        counts.sparkSession, "lang string, total long, bits array<boolean>", records
    )
    # Use fixed-point integers so the result doesn't depend on summation order.
    scale = 1 << 40
    sum_exprs = (
        F.expr(f"sum(if(bits[{bit}], bigint(count / total * {scale}), 0))")
        for bit in range(has_bit.shape[1])
    )
    cells, *columns = (
        join_codes(counts, languages, "lang")
        .groupBy("cell")
        .agg(*sum_exprs)
        .toArrow()
        .columns
    )
    positive_freqs = np.zeros((1 << BUCKET_BITS, has_bit.shape[1]))
    positive_freqs[cells.to_numpy()] = np.column_stack(columns) / scale

    def smooth(frequencies: np.ndarray, num_languages: np.ndarray) -> np.ndarray:
        uniform_weight = np.where(num_languages > 0, SMOOTHING, 1)
        return (1 - uniform_weight) * frequencies / np.maximum(
            num_languages, 1
        ) + uniform_weight / (1 << BUCKET_BITS)

    odds = smooth(positive_freqs, has_bit.sum(axis=0)) / smooth(
        positive_freqs[:, -1:] - positive_freqs, (~has_bit).sum(axis=0)
    )
    return np.log(odds).astype(np.float32)


def _fit_bit_weights(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Weight each codeword bit by its classifier's accuracy on that language's training texts."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    num_bits = model.codewords.shape[1]

    def encode_votes(text: str) -> list[np.ndarray]:
        return [
            np.arange(num_bits)
            + num_bits * (broadcast_model.value.margins(text)[:-1] > 0)
        ]

    vote_counts = _count_cells_by_language(sample, 2 * num_bits, encode_votes).toArrow()
    rows = pc.index_in(
        vote_counts["lang"], pa.array(model.languages, vote_counts["lang"].type)
    )
    vote_matrix = np.zeros((len(model.languages), 2 * num_bits))
    vote_matrix[rows.to_numpy(), vote_counts["cell"].to_numpy()] = vote_counts[
        "count"
    ].to_numpy()
    negative_votes, positive_votes = np.hsplit(vote_matrix, 2)
    correct_votes = 1 + np.where(model.codewords > 0, positive_votes, negative_votes)
    return replace(
        model, bit_weights=correct_votes / correct_votes.sum(axis=1, keepdims=True)
    )


def _count_cells_by_language(
    sample: DataFrame,
    num_cells: int,
    extract_cells: Callable[[str], Iterable[np.ndarray]],
) -> DataFrame:
    """Return the ``count`` per ``lang`` and ``cell``. ``extract_cells`` maps a text to indices below ``num_cells``."""

    def flush(counts_by_language: dict[str, np.ndarray]) -> Batches:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            cells = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(cells)),
                    "cell": cells,
                    "count": counts[cells],
                }
            )

    def count_partition(batches: Batches) -> Batches:
        counts_by_language = defaultdict(lambda: np.zeros(num_cells, np.int64))
        for batch in slice_batches_by_size(batches, "text"):
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                for cells in extract_cells(text) if has_letter(text) else ():
                    np.add.at(counts_by_language[language], cells.astype(np.intp), 1)
                if len(counts_by_language) >= _MAX_BUFFERED_LANGUAGES:
                    yield from flush(counts_by_language)
        yield from flush(counts_by_language)

    partial_counts = map_batches(
        sample, count_partition, "lang string, cell long, count long"
    )
    return partial_counts.groupBy("lang", "cell").agg(F.sum("count").alias("count"))

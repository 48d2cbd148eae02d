"""Quality filtering by a likelihood ratio of hashed n-grams, implemented with Spark SQL expressions only.

Two multinomial distributions over hashed unigrams and bigrams are estimated, one on trusted text and one on the raw
corpus (as in Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Runs of punctuation are
treated as separate tokens. A document's score is the mean log-likelihood ratio of its n-grams. A document is kept if it
passes two base rules and its score meets a threshold.

Text that is not represented in the trusted set scores low, including good text in another language. The trusted set
should therefore cover every language that is to be kept.
"""

import json
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.columns import let, sanitize_text
from closebell.sources.scratch import materialize

# The model has one weight per bucket, regardless of corpus size.
NUM_BUCKETS = 1 << 16
# Additive smoothing for both distributions, scaled to the size of the trusted one, to damp the effect of rare n-grams.
PSEUDO_COUNT = 16
# In nats per n-gram. Text similar to the trusted set scores above 0; the margin allows for noise in short texts.
THRESHOLD = -0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Cap on the number of trusted documents, which bounds the size of the id broadcast.
MAX_TRUSTED_DOCS = 50_000

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Java regex matches a class of single characters with one lookup, but checks ranges one by one.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{WHITESPACE}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
# Weights are fixed-point integers with this many units per nat, so their sums are exact.
_FIXED_POINT_SCALE = 10_000
# Enough bits for any array index.
_START_BITS = 31


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratio of the probability in trusted text to the probability in the raw corpus."""

    weights: tuple[int, ...]


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Return the documents with ``quality`` 1 in ``labels``, limited to the ``max_docs`` ids with the lowest hashes."""
    trusted_ids = (
        labels.filter("quality = 1")
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return docs.join(F.broadcast(trusted_ids), "doc_id", "left_semi")


def fit_quality_model(
    raw_df: DataFrame, trusted_df: DataFrame, buckets: int = NUM_BUCKETS
) -> QualityModel:
    """Fit bucket weights from the n-gram counts of both ``text`` columns. If either has no words, all weights are 0.

    ``buckets`` must be a power of two. Counts are partially aggregated within tasks, so a frequent word contributes
    only one row per task to the shuffle.
    """
    if buckets < 1 or buckets.bit_count() != 1:
        raise ValueError(f"the number of buckets must be a power of two, not {buckets}")
    counts_df = materialize(
        _count_ngram_buckets(raw_df, buckets)
        .selectExpr("bucket", "0L as in_trusted", "count as in_raw")
        .union(
            _count_ngram_buckets(trusted_df, buckets).selectExpr(
                "bucket", "count", "0L"
            )
        )
        .groupBy("bucket")
        .agg(F.sum("in_trusted").alias("in_trusted"), F.sum("in_raw").alias("in_raw"))
    )
    trusted_total, raw_total = counts_df.agg(
        F.sum("in_trusted"), F.sum("in_raw")
    ).first()
    if not trusted_total or not raw_total:
        return QualityModel((0,) * buckets)
    ratio = (F.col("in_trusted") + PSEUDO_COUNT) / (
        F.col("in_raw") * (trusted_total / raw_total) + PSEUDO_COUNT
    )
    weights = dict(
        counts_df.select(
            "bucket", F.round(F.log(ratio) * _FIXED_POINT_SCALE).cast("long")
        ).collect()
    )
    return QualityModel(tuple(weights.get(bucket, 0) for bucket in range(buckets)))


def evaluate_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter decision, without a shuffle.

    Words are split on ASCII whitespace.

    - ``n_words``: number of words; ``word_chars``: code points in them; ``n_symbols``: characters from ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    - ``base_failed``: fewer than 50 words, or more than half of them repeated
    - ``kept``: the base rules pass and ``log_ratio`` is greater than or equal to ``threshold``

    Null or empty text gets zero for every metric and is not kept. Null ids and duplicate rows pass through. Time
    complexity is O(n log n) for a text of n words.
    """
    text = F.col("text")
    # Every symbol is one byte, and byte length avoids the scan that counting code points requires.
    symbol_count = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, f"[{SYMBOLS}]", "")
    )
    scored_df = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        _build_quality_struct(text, model, threshold).alias("verdict"),
        symbol_count.cast("long").alias("n_symbols"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
    )
    leading_cols = [
        "doc_id",
        "verdict.n_words",
        "verdict.word_chars",
        "n_symbols",
        "n_dup_lines",
    ]
    return scored_df.select(
        *leading_cols,
        "verdict.n_repeat_words",
        "verdict.base_failed",
        "verdict.kept",
        "verdict.log_ratio",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return docs.filter(_build_quality_struct(sanitize_text(), model, threshold)["kept"])


def _count_ngram_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """Return the ``count`` of unigrams and bigrams per hash ``bucket``.

    Exploding to one row per token keeps the hashing in codegen, which higher-order array functions don't support.
    """
    token = F.col("token")
    next_token = F.col("following")
    ngrams = F.array(
        _hash_to_bucket([token], buckets),
        F.when(next_token.isNotNull(), _hash_to_bucket([token, next_token], buckets)),
    )
    return (
        docs.select(_tokenize(sanitize_text()).alias("tokens"))
        .select("tokens", F.posexplode_outer("tokens").alias("index", "token"))
        .filter(token.isNotNull())
        .select(token, F.get("tokens", F.col("index") + 1).alias("following"))
        .select(F.explode(ngrams).alias("bucket"))
        .filter("bucket is not null")
        .groupBy("bucket")
        .count()
    )


def _build_quality_struct(
    text: Column, model: QualityModel, threshold: float
) -> Column:
    def compute_metrics(parts: Column) -> Column:
        def build_metrics_struct(words: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                (F.length(text) - (F.size(parts) - 1)).cast("long").alias("word_chars"),
                _count_words_in_repeated_trigrams(words).alias("n_repeat_words"),
                _mean_weight(text, model).alias("log_ratio"),
            )

        return let(F.array_remove(parts, ""), build_metrics_struct)

    def apply_rules(metrics: Column) -> Column:
        failed = (metrics.n_words < MIN_WORDS) | (
            100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics.log_ratio >= threshold)
        )

    return let(let(_split_on_whitespace(text), compute_metrics), apply_rules)


def _mean_weight(text: Column, model: QualityModel) -> Column:
    """Return the mean weight of the text's unigrams and bigrams in nats, or 0 if it has none."""

    def compute_mean(tokens: Column, weights: Column) -> Column:
        def get_weight(*ngram: Column) -> Column:
            return F.get(weights, _hash_to_bucket(ngram, len(model.weights)))

        n_bigrams = F.size(tokens) - 1
        ngram_weights = F.zip_with(
            F.slice(tokens, 1, n_bigrams),
            _slice_from(tokens, 1),
            lambda a, b: get_weight(a, b) + get_weight(b),
        )
        total = get_weight(F.get(tokens, 0)) + _array_sum(ngram_weights)
        return F.when(
            n_bigrams >= 0, total / (2 * n_bigrams + 1) / _FIXED_POINT_SCALE
        ).otherwise(0.0)

    # The JSON is parsed once during plan optimization; one literal per weight would take far longer to build.
    weight_table = F.from_json(
        F.lit(json.dumps(model.weights, separators=(",", ":"))), "array<bigint>"
    )
    return let(
        weight_table,
        lambda weights: let(
            _tokenize(text), lambda tokens: compute_mean(tokens, weights)
        ),
    )


def _split_on_whitespace(text: Column) -> Column:
    """Split on every whitespace character, keeping empty strings. A single-character delimiter avoids a regex."""
    for character in WHITESPACE.replace(" ", ""):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.split(text, " ")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _hash_to_bucket(ngram: Sequence[Column], buckets: int) -> Column:
    return F.hash(*ngram).bitwiseAND(buckets - 1)


def _slice_from(items: Column, index: int) -> Column:
    """Return the items from zero-based ``index`` onward. A shifted copy is cheaper than per-item index arithmetic."""
    return F.slice(items, index + 1, F.size(items))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a repeated trigram, sorting the trigrams so that duplicates are adjacent.

    Trigrams are first sorted as packed integer keys (hash in the high bits, start index in the low bits), which is fast
    and leaves few candidates. Only those are then sorted and compared by text, so hash collisions never count as repeats.
    """

    def build_trigram_keys(second_words: Column, third_words: Column) -> Column:
        def pack_key(first_word: Column, start: Column) -> Column:
            trigram_hash = F.xxhash64(
                first_word, F.get(second_words, start), F.get(third_words, start)
            )
            return F.shiftleft(trigram_hash, _START_BITS).bitwiseOR(start)

        return F.transform(F.slice(words, 1, F.size(third_words)), pack_key)

    def has_same_hash(left: Column, right: Column) -> Column:
        return F.shiftright(left.bitwiseXOR(right), _START_BITS) == 0

    def resolve_trigram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        trigram = F.concat_ws(
            " ", F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)
        )
        return F.struct(trigram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, index: F.least(
                    F.lit(3), start - F.get(starts, index - 1)
                ),
            )
        )

    keys = let(
        _slice_from(words, 1),
        lambda second: let(
            _slice_from(words, 2), lambda third: build_trigram_keys(second, third)
        ),
    )
    candidates = F.transform(
        _filter_adjacent_duplicates(keys, has_same_hash), resolve_trigram
    )
    duplicates = _filter_adjacent_duplicates(
        candidates, lambda left, right: left.words == right.words
    )
    return let(F.sort_array(duplicates.start), count_covered_words)


def _filter_adjacent_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the items that match another item under ``is_match``. Matching items must be adjacent once sorted."""

    def keep_duplicates(
        sorted_items: Column, prev_items: Column, next_items: Column
    ) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            return is_match(item, F.get(prev_items, index)) | is_match(
                item, F.get(next_items, index)
            )

        return F.filter(sorted_items, matches_neighbour)

    def find_duplicates(sorted_items: Column) -> Column:
        shifted = F.concat(F.array(F.lit(None)), sorted_items)
        return let(
            shifted,
            lambda lag: let(
                _slice_from(sorted_items, 1),
                lambda lead: keep_duplicates(sorted_items, lag, lead),
            ),
        )

    return let(F.sort_array(items), find_duplicates)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

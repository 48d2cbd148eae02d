"""Tests for document quality metrics and filtering. The low-quality texts are synthetic."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from closebell.llm import queries
from closebell.llm.quality import (
    PSEUDO_COUNT,
    QualityModel,
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
    select_trusted_documents,
)
from closebell.llm.queries_sql import QUALITY_MEASURES
from tests.llm.samples import documents, make_edge_case_documents, prose, table
from tests.support import collect_sorted_rows, sort_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = QualityModel((0,))


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab \n", k=length)) for length in range(200)]
    boundary_cases = [(49, 0), (50, 0), (45, 15), (44, 15)]
    boundary_texts = [
        " ".join(map(str, [*range(n_distinct), *range(n_repeated)]))
        for n_distinct, n_repeated in boundary_cases
    ]
    rows = [
        *make_edge_case_documents(100_000),
        *enumerate(random_texts + boundary_texts, start=100),
    ]
    expected = [
        (doc_id, *metrics, not metrics[-1])
        for doc_id, text in rows
        for metrics in [reference_metrics(text or "")]
    ]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, rows), NEUTRAL_MODEL), *METRIC_COLUMNS, "kept"
    ) == sort_rows(expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted_df = documents(spark, [(1, "a b")] * 10)
    raw_df = documents(spark, [(1, "a b")] * 10 + [(2, "a c")] * 10)
    good_weight, bad_weight = (
        math.log((count + PSEUDO_COUNT) / (10 / 2 + PSEUDO_COUNT)) for count in (10, 0)
    )
    scores = dict(
        collect_sorted_rows(
            evaluate_quality(raw_df, fit_quality_model(raw_df, trusted_df)),
            "doc_id",
            "log_ratio",
        )
    )
    assert scores == pytest.approx(
        {1: 2 * good_weight / 3, 2: 2 * bad_weight / 3}, abs=1e-4
    )


def test_scores_match_reference_with_hash_collisions(spark):
    texts = [
        *(prose(seed, 40) for seed in range(30)),
        *(text or "" for _, text in make_edge_case_documents(200)),
    ]
    punctuation = re.escape(string.punctuation)
    tokens = [
        re.findall(rf"[^\x20\x09-\x0D{punctuation}]+|[{punctuation}]+", text)
        for text in texts
    ]
    ngrams = [
        [*((token, None) for token in doc_tokens), *pairwise(doc_tokens)]
        for doc_tokens in tokens
    ]
    hashed_df = table(spark, "a string, b string", set().union(*ngrams)).selectExpr(
        "a", "b", "pmod(hash(a, b), 64)"
    )
    bucket_by_ngram = {(a, b): bucket for a, b, bucket in hashed_df.collect()}
    trusted_counts, raw_counts = (
        Counter(bucket_by_ngram[ngram] for doc_ngrams in corpus for ngram in doc_ngrams)
        for corpus in (ngrams[:20], ngrams)
    )

    def log_ratio(ngram: tuple) -> float:
        expected_count = (
            raw_counts[bucket_by_ngram[ngram]]
            * trusted_counts.total()
            / raw_counts.total()
        )
        return math.log(
            (trusted_counts[bucket_by_ngram[ngram]] + PSEUDO_COUNT)
            / (expected_count + PSEUDO_COUNT)
        )

    docs = documents(spark, enumerate(texts))
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, docs.where("doc_id < 20"), buckets=64)
    )
    expected = {
        doc_id: sum(map(log_ratio, doc_ngrams)) / max(len(doc_ngrams), 1)
        for doc_id, doc_ngrams in enumerate(ngrams)
    }
    assert dict(collect_sorted_rows(scored_df, "doc_id", "log_ratio")) == pytest.approx(
        expected, abs=1e-4
    )


def test_each_ngram_is_counted_once_in_short_documents(spark):
    docs = documents(spark, list(enumerate([None, " \n", "a", "a b", "a, b"])))
    scores = collect_sorted_rows(
        evaluate_quality(docs, QualityModel((10_000,))), "doc_id", "log_ratio"
    )
    assert scores == [(0, 0.0), (1, 0.0), (2, 1.0), (3, 1.0), (4, 1.0)]


@pytest.mark.parametrize("buckets", [-2, 0, 1000])
def test_bucket_count_must_be_power_of_two(spark, buckets):
    with pytest.raises(ValueError, match="power of two"):
        fit_quality_model(documents(spark, []), documents(spark, []), buckets)


def test_filter_drops_junk_passing_base_rules_and_threshold_is_inclusive(spark):
    clean_rows = [(seed, prose(seed, 300)) for seed in range(150)]
    junk_rows = [
        (seed, prose(seed, 300).replace(" ", "### ")) for seed in range(150, 170)
    ]
    docs = documents(spark, clean_rows + junk_rows)
    model = fit_quality_model(docs, docs.where("doc_id < 70"))
    assert collect_sorted_rows(filter_by_quality(docs, model)) == collect_sorted_rows(
        docs.where("doc_id < 150")
    )
    assert [
        filter_by_quality(docs, NEUTRAL_MODEL, threshold).count()
        for threshold in (0, 1e-9)
    ] == [170, 0]


def test_model_is_neutral_without_trusted_documents(spark):
    docs = documents(spark, [(1, prose(1, 60))])
    empty_df = documents(spark, [])
    assert (
        set(fit_quality_model(docs, empty_df).weights)
        == set(fit_quality_model(empty_df, empty_df).weights)
        == {0}
    )
    assert evaluate_quality(empty_df, NEUTRAL_MODEL).collect() == []


def test_trusted_documents_are_filtered_by_label_and_capped(spark):
    docs = documents(spark, [(doc_id, "a") for doc_id in (None, *range(9))])
    labels = table(
        spark, "doc_id long, quality int", [(1, 1), (2, 0), (3, None), (4, 1), (5, 1)]
    )
    assert collect_sorted_rows(select_trusted_documents(docs, labels), "doc_id") == [
        (1,),
        (4,),
        (5,),
    ]
    assert select_trusted_documents(docs, labels, max_docs=2).count() == 2


def test_sample_matches_reference_sql_without_python_udfs_or_shuffles(
    spark, sample, sample_sql, capsys
):
    scored_df = queries.judge_quality(spark, sample)
    assert collect_sorted_rows(scored_df, *METRIC_COLUMNS) == sort_rows(
        sample_sql(QUALITY_MEASURES)
    )
    scored_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_model_predicts_held_out_sample_labels(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, select_trusted_documents(docs, labels.where("doc_id % 3 > 0"))
    )
    holdout_df = (
        evaluate_quality(docs, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .where("not base_failed")
    )
    confusion_matrix = Counter(collect_sorted_rows(holdout_df, "quality", "kept"))
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )

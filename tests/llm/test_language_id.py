import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from closebell.llm import queries
from closebell.llm.language_id import (
    build_codebook,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.samples import SYLLABLES, documents, make_edge_case_documents, prose
from tests.support import collect_sorted_rows

TRAINING_DOCS = [
    (seed, prose(seed, 60, language), language)
    for seed, language in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [
                *TRAINING_DOCS,
                (900, None, "xx"),
                (901, "12", "yy"),
                (902, "ta ko", None),
            ],
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20, 32])
def test_codewords_differ_in_over_half_of_bits_and_no_bit_is_constant(languages):
    codewords = build_codebook(languages)
    assert all(
        2 * (left != right).sum() > len(left)
        for left, right in combinations(codewords, 2)
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


@pytest.mark.parametrize("languages, bits", [(33, 60), (256, 80), (1000, 100)])
def test_large_codebooks_have_logarithmic_length_and_high_hamming_distance(
    languages, bits
):
    codewords = build_codebook(languages)
    distances = (bits - codewords @ codewords.T)[np.triu_indices(languages, 1)] / 2
    assert codewords.shape == (languages, bits) and distances.min() >= 0.38 * bits
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_trains_and_predicts_with_300_languages(spark):
    def make_text(language: int, seed: int) -> str:
        words = [
            "".join(
                random.Random(f"{language} {n}").choices(
                    "abcdefghijklmnopqrstuvwxyz", k=5
                )
            )
            for n in range(8)
        ]
        return " ".join(random.Random(seed).choices(words, k=40))

    model = fit_language_model(
        documents(spark, [(n, make_text(n, 0), f"l{n}") for n in range(300)]).coalesce(
            1
        )
    )
    assert [model.predict(make_text(n, 1))[::2] for n in range(300)] == [
        (f"l{n}", True) for n in range(300)
    ]


def test_margins_and_decoding_match_reference_implementation(model):
    def hash_ngrams(text: str) -> list[int]:
        buckets, padded = [], f" {text} \0\0\0"
        for start in range(len(text) + 2):
            state = 1
            for character in padded[start : start + 4]:
                state = (state + ord(character)) * 0x9E3779B1 % 2**32
                buckets.append(state >> 16)
        return buckets

    texts_by_language = [
        [text for _, text, lang in TRAINING_DOCS if lang == name]
        for name in model.languages
    ]
    bucket_counts = [
        Counter(bucket for text in texts for bucket in hash_ngrams(text))
        for texts in texts_by_language
    ]
    frequencies = [
        {bucket: count / counts.total() for bucket, count in counts.items()}
        for counts in bucket_counts
    ]

    def log_prob(bucket: int, bit: int, sign: int) -> float:
        class_freqs = [
            freqs.get(bucket, 0)
            for freqs, codeword in zip(frequencies, model.codewords)
            if codeword[bit] == sign
        ]
        return math.log(0.99 * sum(class_freqs) / len(class_freqs) + 0.01 / 65536)

    mixed_text = f"{prose(1, 9, 'bb')} {prose(2, 4, 'dd')}"
    features = hash_ngrams(mixed_text)
    bits = range(model.codewords.shape[1])
    margins = [
        sum(log_prob(b, bit, 1) - log_prob(b, bit, -1) for b in features)
        / (len(features) + 16)
        for bit in bits
    ]
    assert model.margins(mixed_text)[:-1] == pytest.approx(margins, abs=1e-4)
    (best_loss, language), (second_loss, _), *_ = sorted(
        (
            sum(weights[bit] * math.exp(-codeword[bit] * margins[bit]) for bit in bits),
            name,
        )
        for name, codeword, weights in zip(
            model.languages, model.codewords, model.bit_weights
        )
    )
    assert model.predict(mixed_text) == (
        language,
        pytest.approx(1 - best_loss / second_loss, abs=1e-4),
        True,
    )


def test_language_with_variant_labels_is_ambiguous_but_not_filtered_out(spark):
    variants = [
        (seed, text, f"aa-{seed % 3}" if lang == "aa" else lang)
        for seed, text, lang in TRAINING_DOCS
    ]
    model = fit_language_model(documents(spark, variants))
    docs_df = documents(spark, [(seed, prose(seed, 60)) for seed in range(1000, 1020)])
    assert (
        collect_sorted_rows(identify_languages(docs_df, model), "ambiguous")
        == [(True,)] * 20
    )
    assert filter_known_languages(docs_df, model).count() == 20


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == sorted(SYLLABLES)
    assert [
        model.predict(prose(1000, 8, language))[0] for language in SYLLABLES
    ] == list(SYLLABLES)


def test_decoding_corrects_any_single_bit_error(model):
    for language, codeword in zip(model.languages, model.codewords):
        for flips in 1 - 2 * np.eye(len(codeword)):
            assert model.decode(codeword * flips)[0] == language


def test_decoding_downweights_unreliable_bits(model):
    first, second = model.codewords[:2]
    margins = np.where(first == second, first, 0.1 * first)
    reweighted_model = replace(model, bit_weights=model.bit_weights.copy())
    reweighted_model.bit_weights[1] = (first == second) / (first == second).sum()
    assert (model.decode(margins)[0], reweighted_model.decode(margins)[0]) == (
        "aa",
        "bb",
    )
    assert model.decode((first + second) / 2) == ("aa", 0.0)


def test_edge_case_rows_get_valid_predictions(spark, model):
    rows = [*make_edge_case_documents(), (50, "12 + 3 = 15 🙂")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row[1:4] for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[doc_id] for doc_id in (0, 1, 2, 50)] == [("und", 0.0, True)] * 4
    assert by_id[10][::2] == ("aa", False) and by_id[None][0] in SYLLABLES
    assert identify_languages(documents(spark, []), model).collect() == []


def test_unknown_script_is_filtered_out(spark, model):
    docs_df = documents(
        spark,
        [
            (1, prose(1, 30, "bb")),
            (2, "".join(map(chr, range(0x4E00, 0x4F00)))),
            (3, None),
        ],
    )
    assert collect_sorted_rows(
        filter_known_languages(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 1"))


def test_capped_training_sample_is_independent_of_partitioning(spark, model):
    docs_df = documents(spark, TRAINING_DOCS)
    first, second = (
        fit_language_model(docs_df.repartition(num_partitions), docs_per_language=8)
        for num_partitions in (1, 4)
    )
    assert np.array_equal(first.log_odds, second.log_odds) and not np.array_equal(
        first.log_odds, model.log_odds
    )


def test_handles_single_language_and_empty_training_sets(spark):
    assert fit_language_model(documents(spark, TRAINING_DOCS[:1])).predict(
        prose(9, 20)
    ) == ("aa", 1.0, True)
    assert fit_language_model(documents(spark, [])).predict("any text") == (
        "und",
        0.0,
        False,
    )


def test_held_out_accuracy_on_sample(spark, sample, sample_sql):
    true_labels = dict(sample_sql("select doc_id, lang from documents"))
    predictions = queries.identify_languages(spark, sample).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.ambiguous for row in predictions]) < 0.02

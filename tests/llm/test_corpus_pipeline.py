"""Tests that run the corpus pipeline stages on synthetic documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closebell.sources.scratch import write_scratch_table
from tests.llm.samples import documents, make_edge_case_documents, prose, table
from tests.support import collect_sorted_rows

CLEAN_DOCS = [
    (
        seed,
        f"{prose(seed, 150, language)}\n{prose(seed * 999, 150, language)}",
        language,
    )
    for seed, language in enumerate(["aa", "bb"] * 40, start=100)
]


def run_stages(spark, docs_df, data_dir) -> list[list]:
    labels_df = table(
        spark, "doc_id long, quality int", [(doc_id, 1) for doc_id in range(100, 140)]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = write_scratch_table(stage(spark, docs_df, str(data_dir)), name)
        results.append(docs_df.collect())
    return results


def test_each_stage_removes_only_targeted_rows(spark, tmp_path, word_ids):
    long_line = prose(1, 4000)
    unique_line = prose(2, 100)
    injected_rows = [
        (200, prose(3, 300).replace(" ", "### "), "aa"),
        (201, CLEAN_DOCS[0][1], None),
        (202, f"{unique_line}\n{CLEAN_DOCS[2][1]}", "aa"),
        (203, long_line, "aa"),
        (204, f"{long_line} ta", "aa"),
        CLEAN_DOCS[5],
    ]
    edge_case_rows = [row for row in make_edge_case_documents() if row[0] != 10]
    results = run_stages(
        spark, documents(spark, CLEAN_DOCS + injected_rows + edge_case_rows), tmp_path
    )
    after_language, after_quality, after_line_dedup, after_simhash, _ = (
        {row.doc_id for row in result} for result in results
    )
    clean_ids = {doc_id for doc_id, _, _ in CLEAN_DOCS}

    assert clean_ids | {
        200,
        201,
        202,
        203,
        204,
    } <= after_language and after_language.isdisjoint({0, 1, 2})
    assert after_quality == clean_ids | {201, 202, 203, 204}
    assert after_line_dedup == clean_ids | {202, 203, 204}
    assert after_simhash == clean_ids | {202, 203} and len(results[3]) == len(
        after_simhash
    )
    expected_texts = {doc_id: text for doc_id, text, _ in CLEAN_DOCS} | {
        202: unique_line,
        203: long_line,
    }
    assert {row.doc_id: row.text for row in results[3]} == expected_texts
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert sum(row.length for row in results[4]) == sum(
        len(word_ids(text)) + 1 for text in expected_texts.values()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_very_long_rows(
    spark, tmp_path, word_ids, name
):
    rows = make_edge_case_documents()
    docs_df = documents(spark, [(*row, "aa") for row in rows]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    if name == "packing":
        assert collect_sorted_rows(result_df.agg(F.sum("length"))) == [
            (sum(len(word_ids(text)) + 1 for _, text in rows),)
        ]
        return
    assert result_df.dtypes == docs_df.dtypes
    output_rows = collect_sorted_rows(result_df, "doc_id", "text")
    assert set(output_rows) <= set(rows)
    # Expected output row counts for the null, empty, whitespace-only and very long texts.
    expected = {"line_dedup": [1, 1, 1, 1], "simhash_dedup": [1, 0, 0, 1]}.get(
        name, [0, 0, 0, 1]
    )
    assert [output_rows.count(rows[doc_id]) for doc_id in (0, 1, 2, 10)] == expected
    assert output_rows.count(rows[5]) == {"quality_rules": 0, "simhash_dedup": 1}.get(
        name, 2
    )


def test_rare_variant_label_does_not_filter_out_language(spark, sample):
    docs_df = corpus_pipeline.read_table(spark, sample, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", F.expr("if(lang = 'en' and doc_id % 90 = 0, 'en-GB', lang)")
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, relabelled_df, sample
    ).filter("lang like 'en%'")
    assert (
        not relabelled_df.filter("lang = 'en-GB'").isEmpty()
        and filtered_df.count() > 0.99 * docs_df.filter("lang = 'en'").count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_stages(spark, documents(spark, []), tmp_path) == [[]] * 5


def test_falls_back_to_letter_check_and_base_rules_without_labels(spark, tmp_path):
    docs_df = documents(spark, [(1, prose(1, 60), None), (2, "12", None)])
    for stage in (
        corpus_pipeline.keep_known_languages,
        corpus_pipeline.keep_good_quality,
    ):
        assert collect_sorted_rows(stage(spark, docs_df, str(tmp_path)), "doc_id") == [
            (1,)
        ]


def test_packs_most_sample_documents_and_drops_low_quality(
    spark, sample, sample_sql, caplog
):
    caplog.set_level("INFO", "corpus_pipeline")
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample), "doc_id"
        )
    }
    low_quality_ids = {
        doc_id
        for (doc_id,) in sample_sql("select doc_id from labels where quality = 0")
    }
    assert len(packed_ids) > 600 and len(packed_ids & low_quality_ids) < 0.1 * len(
        low_quality_ids
    )
    assert caplog.text.count(" kept ") == 4

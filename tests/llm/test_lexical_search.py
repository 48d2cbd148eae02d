import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebell.llm import lexical_search, queries
from closebell.llm.lexical_search import TermAutomaton, search_documents
from closebell.llm.queries_sql import RANKED_DOCUMENTS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import collect_sorted_rows, sort_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(items: list[tuple], docs: list[tuple], top_k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)

    def compute_score(query_terms: set[str], counts: Counter) -> int:
        length_norm = 50 + 50 * counts.total() * len(doc_term_counts) // total_terms
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term in query_terms
        )

    results = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize_terms(text)
        }
        hits = sorted(
            (-compute_score(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(hits, start=1)
            if neg_score
        ]
    return sort_rows(results)


@given(st.text("aAbÉé_- \0\n1", max_size=30), st.text("aAbÉé_- \0\n1"))
def test_automaton_counts_whole_terms_only(item, text):
    query_terms = list(dict.fromkeys(tokenize_terms(item)))
    counts = Counter(tokenize_terms(text))
    term_ids, occurrences, length = TermAutomaton(pa.array([1]), [item]).scan(
        text.encode()
    )
    assert dict(zip(term_ids, occurrences)) == {
        n: counts[term] for n, term in enumerate(query_terms) if counts[term]
    }
    assert length == counts.total()


@pytest.mark.parametrize("cells", [1, 400, lexical_search.MATRIX_CELLS])
def test_item_sums_are_exact_for_any_matrix_size(monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "MATRIX_CELLS", cells)
    rng = np.random.default_rng(0)
    items = [" ".join(f"t{term}" for term in rng.zipf(1.2, size)) for size in range(40)]
    vocabulary = list(dict.fromkeys(" ".join(items).split()))
    term_item_matrix = np.array(
        [[term in item.split() for item in items] for term in vocabulary], np.int64
    )
    term_ids = [
        np.flatnonzero(rng.random(len(vocabulary)) < fraction)
        for fraction in (0, 0.1, 0.5, 1)
    ]
    term_scores = [rng.integers(1 << 36, size=len(ids)) for ids in term_ids]
    actual = TermAutomaton(pa.array(range(len(items))), items).sums_by_item(
        term_ids, term_scores
    )
    assert len(vocabulary) > lexical_search.COMMON_TERMS
    assert [sums.tolist() for sums in actual] == [
        (scores @ term_item_matrix[ids]).tolist()
        for ids, scores in zip(term_ids, term_scores)
    ]


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 12_000])
def test_edge_cases_and_ties_match_brute_force_for_any_block_size(
    spark, as_if_large, block_bytes
):
    tied_docs = [(doc_id, "a tied text") for doc_id in (None, 58, 57, 56)] + [
        (n, prose(7, 30)) for n in range(70, 60, -1)
    ]
    docs = [
        *make_edge_case_documents(),
        *tied_docs,
        *((n, prose(n, n)) for n in range(20, 50)),
    ]
    duplicate_id_items = [(20, "TIED"), (20, "TIED"), (21, prose(7, 9)), (21, "one")]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_items,
        (None, "ta ko"),
        (22, "zz"),
    ]
    result_df = search_documents(
        table(spark, ITEM_SCHEMA, items),
        documents(spark, docs),
        top=5,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(result_df) == reference_search(items, docs, 5)


def test_collects_only_distinct_terms_for_skewed_item_id(spark):
    items = [(1, f"É{n % 7}_b{n % 11}\0c{n % 13}") for n in range(1001)] + [
        (2, "c1 " * 1000),
        (3, "b2"),
        (4, None),
    ]
    docs = [(n, f"É{n} é{n} B{n} c1") for n in range(15)]
    blocks = list(
        lexical_search._iter_item_blocks(
            table(spark, ITEM_SCHEMA, items), block_bytes=100
        )
    )
    assert len(blocks) == 2 and sum(block.nbytes for block in blocks) < 300
    result_df = search_documents(
        table(spark, ITEM_SCHEMA, items), documents(spark, docs), top=9, block_bytes=100
    )
    assert collect_sorted_rows(result_df) == reference_search(items, docs, 9)


def test_top_k_breaks_ties_by_smallest_id_after_early_pruning(monkeypatch):
    monkeypatch.setattr(lexical_search, "PENDING_HITS", 1)
    scores = np.random.default_rng(0).integers(4, size=(60, 3))
    accumulator = lexical_search._TopKAccumulator(items=3, top=4)
    for doc_id in reversed(range(60)):
        accumulator.offer(doc_id, scores[doc_id])
    assert (
        accumulator.pruned()["doc_id"].to_pylist()
        == np.argsort(-scores.T, kind="stable")[:, :4].ravel().tolist()
    )


@pytest.mark.parametrize(
    "items, docs", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, None)])]
)
def test_returns_no_rows_when_nothing_matches(spark, items, docs):
    assert (
        search_documents(
            table(spark, ITEM_SCHEMA, items), documents(spark, docs)
        ).collect()
        == []
    )


def test_sample_matches_reference_sql(spark, sample, sample_sql):
    assert collect_sorted_rows(queries.search_benchmark(spark, sample)) == sort_rows(
        sample_sql(RANKED_DOCUMENTS)
    )

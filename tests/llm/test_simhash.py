import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from closebell.llm import queries
from closebell.llm.simhash import (
    fingerprint,
    drop_near_duplicates,
    find_near_duplicate_edges,
    compute_segment_bounds,
    group_by_simhash,
)
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    brute_force_components,
    table,
)
from tests.support import collect_sorted_rows, sort_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = zip(
        *(
            f"{xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        )
    )
    return int(
        "".join("01"[2 * column.count("1") > len(shingles)] for column in bits) or "0",
        2,
    )


def is_near(left: int, right: int) -> bool:
    return ((left ^ right) & UINT64_MASK).bit_count() <= 3


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = brute_force_components(fingerprints, is_near)
    id_root_pairs = sorted(
        (
            (doc_id, roots[simhash])
            for (doc_id, _), simhash in zip(rows, fingerprints)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_root = {root: doc_id for doc_id, root in id_root_pairs}
    return [
        (doc_id, simhash, min_id_by_root.get(roots[simhash]))
        for (doc_id, _), simhash in zip(rows, fingerprints)
    ]


@given(st.text("aAbÉé \t\n\x0b\x1c "))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize("tile_rows", [4096, 8, 1])
def test_tiled_search_finds_same_components_as_all_pairs(spark, as_if_large, tile_rows):
    rng = random.Random(tile_rows)
    fingerprints = {0, 7, 15, -1, -8, -(2**63)}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value - 2**63)
    edges = find_near_duplicate_edges(
        table(spark, "node long", zip(fingerprints)).select("node"), tile_rows=tile_rows
    ).collect()
    pairs = set(map(frozenset, edges))
    assert brute_force_components(
        fingerprints, lambda *pair: frozenset(pair) in pairs
    ) == brute_force_components(fingerprints, is_near)


def test_segment_count_grows_with_fingerprint_count():
    assert [
        len(compute_segment_bounds(count, 3, 4096)) - 1
        for count in (0, 10**4, 10**6, 10**9, 10**11)
    ] == [1, 1, 3, 8, 12]


def test_deduplicates_edge_cases_and_large_duplicate_groups(spark, as_if_large):
    original = prose(1, 3000)
    near_duplicates = [
        (20 + seed, f"{original} {prose(seed, 2)}".upper()) for seed in range(10)
    ]
    rows = [
        *make_edge_case_documents(70_000),
        *near_duplicates,
        *((doc_id, "Two words") for doc_id in range(100, 400)),
        (None, "one"),
    ]
    docs = documents(spark, rows)
    expected = reference_duplicate_groups(rows)
    actual = [
        (doc_id, simhash & UINT64_MASK, group)
        for doc_id, simhash, group in group_by_simhash(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and {2, 21, 100}.isdisjoint(
        group for *_, group in expected
    )
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(identity")
        == 2
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        {(group,) for *_, group in expected}
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample, sample_sql):
    groups = reference_duplicate_groups(
        sample_sql("select doc_id, text from documents")
    )
    expected = [(doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in groups]
    assert collect_sorted_rows(queries.dedup_simhash(spark, sample)) == sort_rows(
        expected
    )

import hashlib
import json
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebell.llm import queries
from closebell.llm.chunk_cache import CHARACTER_OF_BYTE, resolve_tokenizer_path
from closebell.llm.token_alignment import (
    align_documents,
    count_links,
    explode_group_spans,
    score_alignments,
    build_vocabulary_map,
)
from closebell.llm.tokenizer_pair import TokenizerPair
from tests.llm.samples import documents, make_edge_case_documents
from tests.support import collect_sorted_rows, sort_rows, approx_row

RESULT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
CHAR_TO_BYTE = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}
FRAGMENTS = [
    *" \n\r\t\0\x85\xa0  　▁.;,'=é漢🙂1",
    "  ",
    "'s",
    "the",
    "ing",
    "A",
    "<s>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_TOKENIZER
    )


@pytest.fixture(scope="module")
def warm_pair(paths) -> TokenizerPair:
    return TokenizerPair(*paths)


@pytest.fixture(scope="module")
def plain_tokens(paths):
    """Return a function that encodes unchunked text into (token ID, bytes) pairs directly with each library."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text: str) -> tuple[list, list]:
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return (
            [
                (token_id, bytes(map(CHAR_TO_BYTE.get, token)))
                for token_id, token in zip(encoded.ids, encoded.tokens)
            ],
            [
                (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
                for token_id in tokenizer_b.encode(text)
            ],
        )

    return tokenize


def reference_alignment_groups(text: str | None, plain_tokens) -> list[list[list[int]]]:
    tokenizations = plain_tokens(text or "")
    if not text or any(
        b"".join(token_bytes for _, token_bytes in tokens) != f" {text}".encode()
        for tokens in tokenizations
    ):
        return []
    offset_maps = [
        {
            end: n
            for n, end in enumerate(accumulate((len(s) for _, s in tokens), initial=0))
        }
        for tokens in tokenizations
    ]
    return [
        [
            [token_id for token_id, _ in tokens[offset_map[start] : offset_map[end]]]
            for tokens, offset_map in zip(tokenizations, offset_maps)
        ]
        for start, end in pairwise(
            sorted(offset_maps[0].keys() & offset_maps[1].keys())
        )
    ]


def reference_alignment_result(rows: list[tuple], plain_tokens) -> list[tuple]:
    doc_groups = [
        (doc_id, reference_alignment_groups(text, plain_tokens))
        for doc_id, text in rows
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups in doc_groups
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=30,
    )
)
def test_chunked_encoding_matches_full_text_encoding(warm_pair, plain_tokens, texts):
    actual = warm_pair.encode(
        pa.array([" skipped", *(f" {text}x" for text in texts), f" x{texts[0]}"]).slice(
            1
        )
    )
    expected = [
        plain_tokens(text) for text in (*(f"{text}x" for text in texts), f"x{texts[0]}")
    ]
    for side, ids in enumerate(actual):
        assert ids.to_pylist() == [
            [token_id for token_id, _ in tokens[side]] for tokens in expected
        ]


def test_falls_back_to_full_text_when_tokenizer_is_not_chunk_safe(paths, tmp_path):
    config = json.loads(Path(paths[0]).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spacing.json").write_text(json.dumps(config))
    text = " one,two\nthree"
    ids_a, _ = TokenizerPair(str(tmp_path / "spacing.json"), paths[1]).encode(
        pa.array([text])
    )
    assert ids_a.to_pylist() == [
        Tokenizer.from_file(paths[0]).encode(text, add_special_tokens=False).ids
    ]


def test_edge_cases_match_brute_force(spark, paths, plain_tokens):
    rows = [
        *make_edge_case_documents(),
        (100, "the mark ▁ reads back as a space"),
        (101, " <s> leading and trailing </s> "),
    ]
    expected = reference_alignment_result(rows, plain_tokens)
    assert [row[0] for row in expected if row[1:] == (0,) * 6 + ("",)] == [0, 1, 100]
    scored_df = score_alignments(
        align_documents(documents(spark, rows), TokenizerPair(*paths))
    )
    assert collect_sorted_rows(scored_df, *RESULT_COLUMNS) == sort_rows(expected)


def test_tied_links_are_all_marked_best(spark, paths, plain_tokens):
    aligned_df = align_documents(
        documents(spark, [(1, "17 27 27 37"), (2, "17")]), TokenizerPair(*paths)
    )
    seven_id = plain_tokens("7")[1][-1][0]
    expected = [
        (plain_tokens(text)[0][0][0], seven_id, n, n == 2)
        for text, n in (("17", 2), ("27", 2), ("37", 1))
    ]
    assert collect_sorted_rows(
        count_links(aligned_df).filter(f"b = {seven_id}")
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, paths, rows):
    scored_df = score_alignments(
        align_documents(documents(spark, rows), TokenizerPair(*paths))
    )
    assert collect_sorted_rows(scored_df, *RESULT_COLUMNS) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ] * len(rows)


def test_sample_matches_brute_force(spark, sample, sample_sql, plain_tokens):
    expected = reference_alignment_result(
        sample_sql("select doc_id, text from documents"), plain_tokens
    )
    expected_hashed = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    ]
    assert collect_sorted_rows(queries.align_tokenizers(spark, sample)) == sort_rows(
        expected_hashed
    )


def test_group_spans_split_text_at_shared_token_boundaries(
    spark, paths, warm_pair, plain_tokens
):
    rows = make_edge_case_documents()
    expected = []
    pair = TokenizerPair(*paths)
    token_bytes = warm_pair.spellings[1].to_pylist()
    for doc_id, text in rows:
        groups = reference_alignment_groups(text, plain_tokens)
        offsets = accumulate(
            (sum(len(token_bytes[token_id]) for token_id in b) for _, b in groups),
            initial=-1,
        )
        for index, (group, (start, end)) in enumerate(zip(groups, pairwise(offsets))):
            expected.append((doc_id, index, *group, max(start, 0), end))
        assert not groups or expected[-1][-1] == len(text.encode())
    assert collect_sorted_rows(
        explode_group_spans(align_documents(documents(spark, rows), pair), pair)
    ) == sort_rows(expected)
    assert explode_group_spans(
        align_documents(documents(spark, []), pair), pair
    ).isEmpty()


def test_vocabulary_map_picks_most_frequent_link_and_breaks_ties_by_lowest_id(
    spark, paths
):
    links = [([7, 5, 9], [1, 1, 1], [2, 1, 1]), ([5, 3], [1, 2], [1, 4]), ([], [], [])]
    aligned_df = spark.createDataFrame(
        links, "link_a array<int>, link_b array<int>, link_times array<int>"
    )
    assert collect_sorted_rows(build_vocabulary_map(aligned_df)) == [
        approx_row((1, 5, 2, 0.4)),
        approx_row((2, 3, 4, 1.0)),
    ]
    assert build_vocabulary_map(
        align_documents(documents(spark, []), TokenizerPair(*paths))
    ).isEmpty()

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm import queries
from closebell.llm.bpe_automaton import (
    ByteLevelBpe,
    compile_automaton,
    decode_documents,
    decode_ids,
    encode_documents,
)
from closebell.llm.chunk_cache import resolve_tokenizer_path
from tests.llm.samples import documents, make_edge_case_documents
from tests.support import collect_sorted_rows, sort_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def compiled():
    return ByteLevelBpe(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def apply_merges_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for pair in merges:
        index = 0
        while index < len(tokens) - 1:
            if (tokens[index], tokens[index + 1]) == pair:
                tokens[index : index + 2] = ["".join(pair)]
            index += 1
    return tokens


@settings(max_examples=300)
@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", max_size=40), max_size=8)
)
def test_automaton_matches_sequential_merges_for_any_merge_table(rng, words):
    vocab, merges = ["a", "b"], []
    for _ in range(25):
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab and len("".join(pair)) < 9:
            merges.append(pair)
            vocab.append("".join(pair))
    automaton = compile_automaton(
        {token: index for index, token in enumerate(vocab)}, merges
    )
    for word in words:
        assert [
            vocab[token_id] for token_id in automaton.path(word)
        ] == apply_merges_in_order(word, merges)


@settings(max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t 'stAé1.!|<"), min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer_and_round_trips(library, compiled, texts):
    ids = compiled.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_ids(ids, compiled.labels).to_pylist() == texts


def test_concatenated_vocabulary_tokens_match_reference_encoding(library, compiled):
    texts = [
        library.decode([token_id, token_id * 7919 % 50_256])
        for token_id in range(0, 50_256, 3)
    ]
    expected = [encoding.ids for encoding in map(library.encode, texts)]
    assert compiled.encode(pa.array(texts)).to_pylist() == expected


def test_truncated_utf8_and_unknown_ids_match_reference_decoding(library, compiled):
    partial_char_ids = library.encode("🙂").ids[:1]
    ids = pa.array(
        [partial_char_ids, [64, 99_999, None, -1, 65], None, []], pa.list_(pa.int32())
    )
    assert decode_ids(ids, compiled.labels).to_pylist() == [
        library.decode(partial_char_ids),
        "ab",
        "",
        "",
    ]


def test_edge_case_rows_round_trip(spark, library, compiled):
    rows = make_edge_case_documents()
    result_df = decode_documents(
        encode_documents(documents(spark, rows), compiled), compiled
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )
    assert (
        decode_documents(
            encode_documents(documents(spark, []), compiled), compiled
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="only byte-level"):
        ByteLevelBpe(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    with pytest.raises(ValueError, match="new token"):
        compile_automaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_sample_digests_match_reference_tokenizer(spark, sample, sample_sql, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text).ids
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sample_sql("select doc_id, text from documents")
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample)) == sort_rows(
        expected
    )

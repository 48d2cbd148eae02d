from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm import chunk_cache, queries
from closebell.llm.chunk_cache import resolve_tokenizer_path
from closebell.llm.re_pair import compress
from closebell.llm.token_ids import DocumentEncoder
from closebell.llm.token_shards import (
    ShardReader,
    read_manifest,
    read_token_shards,
    serialize_shard,
    write_token_shards,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import rows


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path(queries.WORD_TOKENIZER), 2)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def encoder_and_library(request):
    return DocumentEncoder(
        resolve_tokenizer_path(request.param), 2
    ), Tokenizer.from_file(resolve_tokenizer_path(request.param))


def encode_shard(ids: np.ndarray) -> bytes:
    return serialize_shard(*compress(ids), pa.array([1]), np.array([len(ids)]))


@settings(max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" \n'sAÉßÿ×1.!<|") | st.sampled_from(EDGE_CASE_TEXTS[1:8]),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, reference_tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch, word_ids):
    monkeypatch.setattr(chunk_cache, "CACHED_CHUNKS", 10)
    ids, _ = DocumentEncoder(resolve_tokenizer_path(queries.WORD_TOKENIZER), 2).encode(
        pa.array([prose(1, 300)])
    )
    assert ids.tolist() == [*word_ids(prose(1, 300)), 2]


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 9)), min_size=1, max_size=60),
    st.data(),
)
def test_expand_restores_any_token_range(runs, data):
    ids = np.repeat(*np.array(runs).T).astype("<u4") * 1000
    grammar, symbols = compress(ids, min_count=2)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(symbols, 0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(symbols, start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_repetitive_input():
    grammar, symbols = compress(np.tile(np.arange(50, dtype="<u4"), 4000))
    assert len(symbols) + 2 * len(grammar.rules) < 400 and grammar.lengths.max() > 1000


@pytest.mark.parametrize("vocabulary", [20, 200_000])
def test_range_read_does_not_depend_on_other_symbols(vocabulary):
    random_ids = (
        np.random.default_rng(0).integers(vocabulary, size=300_000).astype("<u4")
    )
    ids = np.concatenate([np.tile(random_ids[:20_000], 10), random_ids])
    content = encode_shard(ids)
    intact_reader, zeroed_tail_reader = (
        ShardReader(pa.BufferReader(data))
        for data in (content, content[:-1000] + bytes(1000))
    )
    for start, stop in [
        (0, 1),
        (255, 257),
        (70_000, 71_234),
        (500_000, 500_000),
        (0, 500_000),
    ]:
        assert np.array_equal(intact_reader.tokens(start, stop), ids[start:stop])
    assert np.array_equal(zeroed_tail_reader.tokens(70_000, 71_234), ids[70_000:71_234])
    with pytest.raises(IndexError):
        intact_reader.tokens(0, 500_001)
    with pytest.raises(ValueError, match="size"):
        ShardReader(pa.BufferReader(content[:-2]))


def test_edge_cases_round_trip_in_order_across_shards(
    spark, as_if_large, tmp_path, encoder, word_ids
):
    docs = [
        *make_edge_case_documents(),
        *((-seed * 2**33, prose(seed, 40)) for seed in range(1, 60)),
    ]
    output_dir = str(tmp_path / "a corpus, 100% new")
    manifest = write_token_shards(
        documents(spark, docs), encoder, output_dir, shard_text_bytes=1000
    )
    docs.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [[*word_ids(text), 2] for _, text in docs]
    stored_rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == list(zip(next(zip(*docs)), ids))
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, ids))
    )

    last_shard = manifest.orderBy("first_token").collect()[-1]
    with pa.OSFile(f"{output_dir}/{last_shard.file}") as file:
        assert (
            manifest.count() > 10
            and ShardReader(file).document(last_shard.n_docs - 1).tolist() == ids[-1]
        )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, docs), encoder, output_dir)


def test_empty_corpus_round_trips(spark, tmp_path, encoder):
    write_token_shards(documents(spark, []), encoder, str(tmp_path / "corpus"))
    assert read_token_shards(spark, str(tmp_path / "corpus")).collect() == []


def test_sample_round_trips_in_under_two_bytes_per_token(
    spark, sample, sample_sql, tmp_path, word_ids
):
    texts = sample_sql("select doc_id, text from documents order by doc_id")
    ids = {doc_id: np.array([*word_ids(text), 2], "<u4") for doc_id, text in texts}
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), crc32(token_ids))
        for (doc_id, token_ids), start in zip(ids.items(), starts)
    ]
    assert (
        rows(
            queries.store_token_shards(spark, sample, str(tmp_path / "corpus")).orderBy(
                "doc_id"
            )
        )
        == expected
    )
    assert (
        read_manifest(spark, str(tmp_path / "corpus"))
        .selectExpr("sum(n_bytes) / sum(n_tokens)")
        .first()[0]
        < 1.5
    )

"""Encode documents to token ids with the tokenizers library, caching results so each distinct word is encoded once."""

import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from closebell.llm.chunk_cache import CHARACTER_OF_BYTE, ChunkCache, concat_list_runs

ID_TYPE = np.dtype("<u4")

# A simple word is Latin-1 letters followed by punctuation. Apostrophes are excluded as they may start a contraction.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LOWERCASE_LETTERS = _LETTERS.lower()
_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXT = f" It's  a\tWord,\n12\r\n3 \x0b!\x0c? {_LETTERS}{_PUNCTUATION} {' A'.join(_PUNCTUATION)} "


class DocumentEncoder:
    """Encodes texts without special tokens, truncation or padding, and appends ``end_id`` to each.

    The tokenizer definition is held in memory, so the encoder can be broadcast to executors that don't have the file.
    Tokenizers that drop whitespace, lowercase and split words from punctuation are applied per distinct word, which is
    many times faster; all others fall back to encoding whole texts. Both paths produce the same ids as the library.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all ``texts`` as a flat array, plus the ``len(texts) + 1`` offsets that delimit them."""
        if self._works_by_word:
            id_lists = self._by_word(texts.cast(pa.string()))
        else:
            id_lists = pa.array(
                map(self._library_ids, texts.to_pylist()), pa.list_(pa.int32())
            )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids.astype(ID_TYPE), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> ChunkCache:
        tokenize = self._tokenizer.model.tokenize

        def encode_chunk(chunk: str) -> list[int]:
            if chunk.strip(_LOWERCASE_LETTERS):
                return self._library_ids(chunk)
            byte_level_chunk = (
                chunk
                if chunk.isascii()
                else chunk.encode().decode("latin-1").translate(CHARACTER_OF_BYTE)
            )
            return [token.id for token in tokenize(byte_level_chunk)]

        return ChunkCache(encode_chunk)

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                _PROBE_TEXT,
                *added_tokens,
                *(f"a{content.upper()} a{content}." for content in added_tokens),
            ]
        )
        return self._by_word(pa.array([probe])).to_pylist() == [
            self._library_ids(probe)
        ]

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_word(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode texts by looking up each distinct word in the cache as two chunks.

        A simple word splits into its lowercased letters and trailing punctuation. Any other word is kept intact and
        paired with an empty chunk.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        is_simple = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
            pc.binary_length(words),
        )
        word_parts = pa.concat_arrays(
            [
                pc.if_else(is_simple, pc.utf8_lower(letters), words),
                pc.if_else(is_simple, punctuation, ""),
            ]
        )
        chunks = word_parts.take(np.arange(len(word_parts)).reshape(2, -1).T.ravel())
        ids_per_word = self._cache.ids_of_runs(chunks, np.arange(0, len(chunks) + 1, 2))
        return concat_list_runs(
            ids_per_word.take(dict_encoded.indices), word_lists.offsets.to_numpy()
        )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of ``ids`` delimited by ``offsets`` into a binary value of little-endian uint32s."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

"""Encode the same texts with a byte-level BPE and a SentencePiece model, tokenizing each distinct word only once."""

import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebell.llm.chunk_cache import CHARACTER_OF_BYTE, ChunkCache

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
# No piece contains this character, so prepending it keeps SentencePiece's dummy prefix space out of a chunk's ids.
_SENTINEL_PREFIX = "\0"
# UTF-8 lead bytes of the two-byte and three-byte non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)
_PROBE_TEXT = f" It's  a\tWord,\n\n12;\r\n3 ﬁn  é ß. <s> x{' A'.join(string.punctuation)} \n  漢字 "


class TokenizerPair:
    """Pairs a byte-level tokenizer loaded from JSON (side A) with a SentencePiece model adding a prefix space (side B).

    Neither side adds special tokens, and special token strings in the input are treated as plain text. Both definitions
    are held in memory, so the pair can be broadcast to executors that don't have the files. Texts are split into chunks
    at byte boundaries that neither tokenizer can merge across, and the chunks are looked up in a cache. If chunking
    would change the ids, whole texts are encoded instead.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self._definition = Path(byte_level_path).read_text(encoding="utf-8")
        self._model = Path(sentencepiece_path).read_bytes()

    def encode(
        self, prefixed_texts: pa.StringArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids for sides A and B. Each text must already start with the prefix space that B adds."""
        return self._encode(prefixed_texts, self._cache, by_chunk=self._works_by_chunk)

    @cached_property
    def spellings(self) -> tuple[pa.BinaryArray, pa.BinaryArray]:
        """The decoded bytes of every token for sides A and B, indexed by token id."""
        char_to_byte = {char: bytes([byte]) for byte, char in CHARACTER_OF_BYTE.items()}

        def decode_bpe_token(token_id: int) -> bytes:
            return b"".join(
                char_to_byte.get(char) or char.encode()
                for char in self._a.id_to_token(token_id) or ""
            )

        def decode_piece(token_id: int) -> bytes:
            piece = self._b.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )

        ids_a = range(self._a.get_vocab_size())
        ids_b = range(self._b.vocab_size())
        return pa.array(map(decode_bpe_token, ids_a), pa.binary()), pa.array(
            map(decode_piece, ids_b), pa.binary()
        )

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids_in_lead(self) -> int:
        return len(self._b.encode(_SENTINEL_PREFIX))

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(
            self._ids_of_chunk if self._works_by_chunk else self._ids_of_text
        )

    @cached_property
    def _works_by_chunk(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        expected_ids = self._encode(
            probe, ChunkCache(self._ids_of_text), by_chunk=False
        )
        return (
            self._encode(probe, ChunkCache(self._ids_of_chunk), by_chunk=True)
            == expected_ids
        )

    @cached_property
    def _parts_bytes(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: A's pre-tokenizer always splits them and no piece of B spans them."""
        can_split = np.zeros((0x100, 0x100), bool)
        can_split[0x21:, list(b" \t\r\n")] = True
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for piece in self.spellings[1].to_pylist():
            can_split[list(piece[:-1]), list(piece[1:])] = False
        return can_split.ravel()

    def _ids_of_chunk(self, chunk: str) -> list[int]:
        return self._both(
            chunk, self._b.encode(_SENTINEL_PREFIX + chunk)[self._ids_in_lead :]
        )

    def _ids_of_text(self, prefixed_text: str) -> list[int]:
        return self._both(prefixed_text, self._b.encode(prefixed_text[1:]))

    def _both(self, chunk: str, ids_b: list[int]) -> list[int]:
        """Return A's ids followed by B's as bitwise complements (negative values), so both sides share one cache."""
        return self._a.encode(chunk, add_special_tokens=False).ids + [
            ~token_id for token_id in ids_b
        ]

    def _encode(
        self, prefixed_texts: pa.StringArray, cache: ChunkCache, by_chunk: bool
    ) -> tuple[pa.ListArray, pa.ListArray]:
        combined_ids = cache.ids_of_runs(
            *(
                self._chunks(prefixed_texts)
                if by_chunk
                else (prefixed_texts, np.arange(len(prefixed_texts) + 1))
            )
        )
        ids = combined_ids.values
        offsets = combined_ids.offsets.to_numpy()
        is_side_a = pc.greater_equal(ids, 0)
        offsets_a = np.searchsorted(
            pc.indices_nonzero(is_side_a).cast(pa.int32()), offsets
        )
        return (
            pa.ListArray.from_arrays(offsets_a, ids.filter(is_side_a)),
            pa.ListArray.from_arrays(
                offsets - offsets_a, pc.bit_wise_not(ids.filter(pc.invert(is_side_a)))
            ),
        )

    def _chunks(
        self, prefixed_texts: pa.StringArray
    ) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into chunks without copying, and return the chunks and the offsets that group them by text."""
        _, offsets_buffer, data_buffer = prefixed_texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int32, len(prefixed_texts) + 1, 4 * prefixed_texts.offset
        )
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        text_bytes = data[text_offsets[0] :]
        split_points = (
            text_offsets[0]
            + 1
            + np.flatnonzero(
                self._parts_bytes.take(
                    text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
                )
            )
        )
        after_three_byte_space = np.isin(
            data.take(split_points - 3, mode="clip"), _THREE_BYTE_SPACE_LEADS
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            split_points[
                (data.take(split_points - 2, mode="clip") != _TWO_BYTE_SPACE_LEAD)
                & ~after_three_byte_space
            ]
        ] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
        ), np.searchsorted(chunk_offsets, text_offsets)

"""Utilities shared by both tokenizers: a cache of encoded text chunks and the byte-level alphabet."""

import os
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from closebell.llm.tasks import lengths_to_offsets

# Per-worker cache limits: maximum number of entries and maximum chunk length in characters.
CACHED_CHUNKS = 650_000
CACHED_CHUNK_CHARS = 40

# Byte-level vocabularies map printable bytes to their Latin-1 character, and the rest to code points from U+0100 up.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHARACTER_OF_BYTE = {byte: chr(byte) for byte in _VISIBLE} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_VISIBLE)))
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class ChunkCache(dict[str, bytes]):
    """Cache of packed token ids by chunk. When full, evicts the newest half, since frequent chunks appear early."""

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        packed_ids = array("i", self._encode(chunk)).tobytes()
        if len(self) >= CACHED_CHUNKS:
            for _ in range(CACHED_CHUNKS // 2):
                self.popitem()
        if len(chunk) <= CACHED_CHUNK_CHARS:
            self[chunk] = packed_ids
        return packed_ids

    def ids_of_runs(
        self, chunks: pa.StringArray, run_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the concatenated token ids for each run of consecutive ``chunks`` delimited by ``run_offsets``."""
        dict_encoded = chunks.dictionary_encode()
        packed_ids = list(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        byte_lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
        id_lookup = pa.ListArray.from_arrays(
            lengths_to_offsets(byte_lengths // 4),
            np.frombuffer(b"".join(packed_ids), np.int32),
        )
        return concat_list_runs(id_lookup.take(dict_encoded.indices), run_offsets)


def concat_list_runs(lists: pa.ListArray, run_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each run of consecutive ``lists`` delimited by ``run_offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(run_offsets), lists.values)

"""Byte-level BPE as a deterministic automaton whose arcs are labelled with tokens.

The automaton accepts exactly the token sequences that applying the merges in order can produce, so one path spells
any word: its tokenization. See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).

Construction starts from one state with a loop for each byte and adds a gadget per merge ``left + right``:

- every state with an arc for ``left`` gains an arc for the merged token, which leads where ``right`` leads;
- arcs for ``left`` are redirected to a copy of their target that has no arc for ``right``.

All arcs with one label share their target, so the transition table only has to say which arcs a state lacks. Its
columns are ordered so that a gadget always removes one unbroken range, and each row is stored as its range bounds.
"""

import json
import re
import string
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from closebell.llm.chunk_cache import CHARACTER_OF_BYTE, ChunkCache
from closebell.llm.columns import select_id_and_text
from closebell.llm.tasks import (
    Batches,
    slice_batches_by_size,
    map_batches,
    lengths_to_offsets,
    ship_library,
)

DECODE_BATCH_ROWS = 256

_CHAR_TO_BYTE = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}


def _build_word_start_table() -> np.ndarray:
    """For each pair of bytes, whether a word starts at the second whatever surrounds them.

    That holds for punctuation after an ASCII letter, and for a space after any character that isn't white space.
    """
    starts = np.zeros((256, 256), bool)
    starts[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    ends_of_white_space = {
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    }
    starts[sorted(set(range(256)) - ends_of_white_space), ord(" ")] = True
    return starts.ravel()


_WORD_STARTS = _build_word_start_table()


@dataclass(frozen=True)
class TokenAutomaton:
    """The transition table. State 0 is the start, and every state accepts.

    ``arcs`` maps a label to its token id, table column and target state, and any other prefix of a label to ``None``.
    ``gaps`` holds for each state the ascending bounds of the ranges of columns for which it has no arc.
    """

    arcs: dict[str, tuple[int, int, int] | None]
    gaps: dict[int, array]

    def path(self, word: str) -> list[int]:
        """The token ids on the one path that spells ``word``.

        The longest arc is followed first, and a dead end leads back to the next shorter one. Only one path leads to
        each position, so none is entered twice.
        """
        arcs, gaps = self.arcs, self.gaps
        ids, trail, limit = [], [], len(word)
        position = state = 0
        while position < len(word):
            missing, longest = gaps[state], None
            for end in range(position + 1, limit + 1):
                arc = arcs.get(word[position:end], False)
                if arc is False:
                    break
                if arc and not bisect_right(missing, arc[1]) & 1:
                    longest = end, arc
            if longest:
                trail.append((position, state))
                position, (token, _, state) = longest
                ids.append(token)
                limit = len(word)
            else:
                limit = position - 1
                position, state = trail.pop()
                ids.pop()
        return ids


def compile_automaton(
    vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
) -> TokenAutomaton:
    """Apply one gadget per merge. Each merge must make a new token from single characters or earlier tokens."""
    alphabet = [label for label in vocabulary if len(label) == 1]
    column, range_end = _assign_table_columns(alphabet, merges)
    target = dict.fromkeys(alphabet, 0)
    gaps = [array("I")]
    for left, right in merges:
        if (
            left in target
            and right in target
            and not bisect_right(gaps[target[left]], column[right]) & 1
        ):
            target[left + right] = target[right]
            gaps.append(_add_range(gaps[target[left]], column[right], range_end[right]))
            target[left] = len(gaps) - 1
        range_end[left] = column[left + right]

    arcs = {label[:length]: None for label in target for length in range(1, len(label))}
    arcs.update(
        {
            label: (vocabulary[label], column[label], state)
            for label, state in target.items()
        }
    )
    return TokenAutomaton(arcs, {state: gaps[state] for state in {0, *target.values()}})


class ByteLevelBpe:
    """A byte-level tokenizer in the JSON format of the tokenizers library, compiled for use in tasks."""

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(definition)
        vocabulary = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.automaton = compile_automaton(vocabulary, pairs)
        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        by_id = {
            token: _label_bytes(label)
            for label, token in (vocabulary | self.added).items()
        }
        self.labels = pa.array(
            [by_id.get(token, b"") for token in range(max(by_id) + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of whole, non-null texts. Added tokens that occur in them keep their own ids.

        Texts are cut into chunks where a word certainly starts, and each distinct chunk is encoded once. A text
        with an added token stays one chunk, because the token may span such a place.
        """
        encoded = texts.cast(pa.binary()).to_pylist()
        content = b"".join(encoded)
        offsets = lengths_to_offsets([len(text) for text in encoded])
        data = np.frombuffer(content, np.uint8)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = _WORD_STARTS.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        for token in map(str.encode, self.added):
            for row in (row for row, text in enumerate(encoded) if token in text):
                is_cut[offsets[row] : offsets[row + 1]] = False
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(content)
        )
        return self._cache.ids_of_runs(chunks, np.searchsorted(cuts, offsets))

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for index, segment in enumerate(self._added_pattern.split(chunk)):
            if index % 2:
                ids.append(self.added[segment])
                continue
            for word, _ in self._splitter.pre_tokenize_str(segment):
                ids += self.automaton.path(word)
        return ids


def encode_documents(
    docs: DataFrame, tokenizer: ByteLevelBpe, decode_again: bool = False
) -> DataFrame:
    """``doc_id`` and the array ``ids`` for every row, without a shuffle. The broadcast grows with the vocabulary only.

    A null or empty text has no ids. Null ids and repeated rows pass through. Time is linear even in one endless word.
    ``decode_again`` adds the ``text`` of :func:`decode_documents` without a second Python worker for each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "text"):
            ids = shared.value.encode(batch["text"])
            decoded = (
                {"text": decode_ids(ids, shared.value.labels)} if decode_again else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    return map_batches(
        select_id_and_text(docs),
        encode,
        "doc_id long, ids array<int>" + ", text string" * decode_again,
    )


def decode_documents(encoded: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add or replace ``text``: the labels of the arcs that the array ``ids`` names, in order.

    Null and unknown ids emit nothing, a null array gives the empty text, and bytes that aren't UTF-8 become U+FFFD.
    """
    ship_library(encoded.sparkSession)
    labels = encoded.sparkSession.sparkContext.broadcast(tokenizer.labels)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids), DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                decode_ids(ids.slice(start, DECODE_BATCH_ROWS), labels.value)
                for start in starts
            ]
        )

    return encoded.withColumn("text", decode("ids"))


def decode_ids(ids: pa.ListArray, labels: pa.BinaryArray) -> pa.StringArray:
    """The text that each list of ids spells."""
    flat = ids.flatten().fill_null(-1).to_numpy()
    emitted = labels.take(
        pa.array(flat, mask=(flat < 0) | (flat >= len(labels)))
    ).fill_null(b"")
    rows = pa.ListArray.from_arrays(
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), emitted
    )
    return pa.array(
        [row.decode(errors="replace") for row in pc.binary_join(rows, b"").to_pylist()],
        pa.string(),
    )


def _assign_table_columns(
    alphabet: Iterable[str], merges: Sequence[Sequence[str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Each token's column, and the end of the range of columns of the tokens that start with it as a left part.

    A merged token inherits the arcs that its left part has at that time. Later heirs stand nearer to the part, so
    at any time a token and the heirs it has yet to get fill one range.
    """
    width = dict.fromkeys(alphabet, 1)
    for left, right in merges:
        if left not in width or right not in width or left + right in width:
            raise ValueError(
                f"the merge of {left!r} and {right!r} doesn't make a new token from earlier ones"
            )
        width[left + right] = 1
    for left, right in reversed(merges):
        width[left] += width[left + right]

    column = dict(
        zip(alphabet, lengths_to_offsets([width[label] for label in alphabet]).tolist())
    )
    free_end = {label: column[label] + width[label] for label in alphabet}
    for left, right in merges:
        free_end[left + right] = free_end[left]
        free_end[left] = column[left + right] = free_end[left] - width[left + right]
    return column, {label: column[label] + width[label] for label in column}


def _add_range(bounds: array, start: int, end: int) -> array:
    """The bounds of a union of ranges after one more is added."""
    before = bisect_left(bounds, start)
    after = bisect_right(bounds, end)
    new = [
        bound for bound, inside in ((start, before & 1), (end, after & 1)) if not inside
    ]
    return bounds[:before] + array("I", new) + bounds[after:]


def _label_bytes(label: str) -> bytes:
    if all(character in _CHAR_TO_BYTE for character in label):
        return bytes(_CHAR_TO_BYTE[character] for character in label)
    return label.encode()


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not definition["normalizer"]
        and "merges" in model
        and not any(model.get(option) for option in model_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    )
    if not plain:
        raise ValueError(
            "only byte-level BPE without a normalizer, affixes or dropout can be compiled"
        )

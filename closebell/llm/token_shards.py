"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

A corpus is a directory containing ``shards/*.repair`` files and a ``manifest`` Parquet table, which lists each shard's
``file``, ``first_token`` (its offset in the stream), ``n_tokens``, ``n_docs``, ``first_doc_id``, ``last_doc_id``,
``n_rules`` and ``n_bytes``. The manifest is written last, and only the files it lists belong to the corpus.

Shard file layout (little-endian):

====================  ==========================================================================================
header                ``REPAIR01``, bytes per symbol, and the counts of terminals, rules, documents and symbols
terminals             token id of each terminal symbol, 32 bits
rules                 two symbols per nonterminal
expansion lengths     number of ids that each nonterminal expands to, 32 bits
documents             id, null flag and end offset of each document
seek index            token offset of every 256th symbol, 32 bits
symbols               the compressed sequence
====================  ==========================================================================================
"""

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.columns import select_id_and_text
from closebell.llm.re_pair import Grammar, compress
from closebell.llm.tasks import (
    Batches,
    slice_batches_by_size,
    create_shared,
    map_batches,
    lengths_to_offsets,
    open_input_file,
)
from closebell.llm.token_ids import ID_TYPE, DocumentEncoder, pack_ids
from closebell.operators.ordering import with_preceding_aggregates
from closebell.sources import filesystem

# Input text size per shard. Bounds task memory and yields about as many rules as 16-bit symbols can address.
SHARD_TEXT_BYTES = 6 << 20
SHARDS_PER_READ_TASK = 8
SYMBOLS_PER_INDEX_ENTRY = 256

_MAGIC = b"REPAIR01"
_HEADER = struct.Struct("<8s5I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("end", "<u4")])
_MANIFEST_SCHEMA = "file string, n_tokens long, n_docs long, first_doc_id long, last_doc_id long, n_rules long, n_bytes long"


def write_token_shards(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    corpus_dir: str,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize all rows, write them to a new ``corpus_dir`` in ascending ``doc_id`` order, and return the manifest.

    Null ids sort first, and ties are broken by a hash of the text; duplicate rows are all written. A null or empty text
    encodes to just the end id, and a document is never split across shards. Each task attempt writes uniquely named
    files, so the manifest never mixes output from a failed attempt with output from its retry.
    """
    spark = docs_df.sparkSession
    corpus_dir = filesystem.qualified(spark, corpus_dir)
    if filesystem.exists(spark, corpus_dir):
        raise FileExistsError(corpus_dir)
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_index, batch in enumerate(
            slice_batches_by_size(batches, "text", shard_text_bytes)
        ):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            grammar, symbols = compress(ids)
            shard_bytes = serialize_shard(
                grammar, symbols, batch["doc_id"], offsets[1:]
            )
            relative_path = (
                f"shards/{partition_id:06d}-{shard_index:05d}-{attempt_id}.repair"
            )
            with create_shared(f"{corpus_dir}/{relative_path}") as stream:
                stream.write(shard_bytes)
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "number": [shard_index],
                    "file": [relative_path],
                    "n_tokens": [len(ids)],
                    "n_docs": [len(batch)],
                    "first_doc_id": batch["doc_id"][:1],
                    "last_doc_id": batch["doc_id"][-1:],
                    "n_rules": [len(grammar.rules)],
                    "n_bytes": [len(shard_bytes)],
                }
            )

    keyed_df = select_id_and_text(docs_df).withColumn("tie", F.xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards_df = map_batches(
        sorted_df, write_partition, f"task long, number long, {_MANIFEST_SCHEMA}"
    )
    shards_df.write.parquet(f"{corpus_dir}/_tasks")
    written_shards_df = spark.read.schema(shards_df.schema).parquet(
        f"{corpus_dir}/_tasks"
    )
    manifest_df = with_preceding_aggregates(
        written_shards_df, [], ["task", "number"], {"first_token": ("sum", "n_tokens")}
    )
    manifest_df.fillna({"first_token": 0}).drop("task", "number").write.parquet(
        f"{corpus_dir}/manifest"
    )
    return read_manifest(spark, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the manifest in ``corpus_dir``, which has one row per shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token long").parquet(
        f"{corpus_dir}/manifest"
    )


def read_token_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids`` (packed uint32s)."""
    corpus_dir = filesystem.qualified(spark, corpus_dir)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_input_file(f"{corpus_dir}/{entry['file']}") as file:
                reader = ShardReader(file)
                ids = reader.tokens(0, reader.offsets[-1])
            starts = entry["first_token"] + reader.offsets[:-1]
            lengths = np.diff(reader.offsets)
            columns = [reader.doc_ids, starts, lengths, pack_ids(ids, reader.offsets)]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    shards_df = read_manifest(spark, corpus_dir).select("file", "first_token")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shards_df.count() // SHARDS_PER_READ_TASK
    )
    return map_batches(
        shards_df.repartition(num_partitions),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def serialize_shard(
    grammar: Grammar, symbols: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
) -> bytes:
    """Serialize a shard to the binary layout described in the module docstring."""
    doc_index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    doc_index["doc_id"], doc_index["is_null"], doc_index["end"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        doc_ends,
    )
    seek_index = lengths_to_offsets(grammar.lengths.take(symbols))[
        :-1:SYMBOLS_PER_INDEX_ENTRY
    ]
    counts = len(grammar.terminals), len(grammar.rules), len(doc_index), len(symbols)
    sections = [
        grammar.terminals.astype(ID_TYPE),
        grammar.rules,
        grammar.lengths[len(grammar.terminals) :].astype("<u4"),
        doc_index,
        seek_index.astype("<u4"),
        symbols,
    ]
    return b"".join(
        [
            _HEADER.pack(_MAGIC, symbols.itemsize, *counts),
            *(section.tobytes() for section in sections),
        ]
    )


class ShardReader:
    """Random-access reader for an open shard file. Loads rules and indexes eagerly and reads symbols on demand."""

    def __init__(self, file: pa.NativeFile):
        magic, symbol_width, num_terminals, num_rules, num_docs, num_symbols = (
            _HEADER.unpack(file.read(_HEADER.size))
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")

        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self._file = file
        self._symbol_type = np.dtype(f"<u{symbol_width}")
        self.grammar = Grammar(
            read_section(ID_TYPE, num_terminals),
            read_section(self._symbol_type, 2 * num_rules).reshape(-1, 2),
            np.concatenate(
                [np.ones(num_terminals, np.uint32), read_section("<u4", num_rules)]
            ),
        )
        doc_index = read_section(_DOCUMENT_DTYPE, num_docs)
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["is_null"].copy()
        )
        self.offsets = np.concatenate([[0], doc_index["end"]])
        self._marks = read_section(
            "<u4", -(-num_symbols // SYMBOLS_PER_INDEX_ENTRY)
        ).astype(np.int64)
        self._symbols_at = file.tell()
        if file.size() != self._symbols_at + num_symbols * symbol_width:
            raise ValueError(
                "the token shard doesn't have the size that its header states"
            )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this shard."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"the shard has {self.offsets[-1]} ids, not {start} to {stop}"
            )
        start_block = np.searchsorted(self._marks, start, "right") - 1
        stop_block = np.searchsorted(self._marks, stop, "right")
        block_size = SYMBOLS_PER_INDEX_ENTRY * self._symbol_type.itemsize
        data = self._file.read_at(
            (stop_block - start_block) * block_size,
            self._symbols_at + start_block * block_size,
        )
        base_offset = self._marks[start_block]
        return self.grammar.expand(
            np.frombuffer(data, self._symbol_type),
            start - base_offset,
            stop - base_offset,
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard, including its end id."""
        return self.tokens(self.offsets[index], self.offsets[index + 1])

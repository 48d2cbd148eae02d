"""Prefilter a large table, without a shuffle, against a set of keys that is too large to broadcast.

This is a blocked Bloom filter stored in a DataFrame: a key's hash selects a block and one bit in each of its words. It
has no false negatives but some false positives, so it must be followed by an exact join, which shuffles only candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.sources.scratch import write_scratch_table

# Gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 48
# Caps the broadcast bitset at 32 MB. Beyond 25 million keys the blocks saturate and the false positive rate rises.
MAX_BLOCKS = 1 << 19

_WORD_COLUMNS = tuple(f"_word_{index}" for index in range(8))


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter over the value combinations of a table's integer ``keys`` columns."""

    keys: Sequence[str]
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], max_blocks: int = MAX_BLOCKS
    ) -> "KeyFilter":
        """Build a filter from the keys of ``rows``. Scans the input twice: to size the filter and to populate it."""
        block_count = min(rows.count() // KEYS_PER_BLOCK + 1, max_blocks)
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(word_col)}) as {word_col}")
            for word_col in _WORD_COLUMNS
        )
        blocks_df = (
            _with_key_hashes(rows, keys, block_count).groupBy("_block").agg(*word_aggs)
        )
        return cls(keys, block_count, write_scratch_table(blocks_df, "key-filter"))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` whose key is in the filter, plus a few false positives."""
        return self._where(rows, True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that are not :meth:`candidates`. These are guaranteed not to match any key."""
        return self._where(rows, False)

    def _where(self, rows: DataFrame, is_candidate: bool) -> DataFrame:
        all_bits_set_sql = " and ".join(
            f"(coalesce({word_col}, 0) & {_bit_mask_sql(word_col)}) != 0"
            for word_col in _WORD_COLUMNS
        )
        probed_df = _with_key_hashes(rows, self.keys, self.block_count).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        return probed_df.filter(F.expr(all_bits_set_sql) == is_candidate).select(
            *rows.columns
        )


def _with_key_hashes(
    rows: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    # Cast to bigint because equal integers of different widths hash differently.
    keys_sql = ", ".join(f"bigint({key})" for key in keys)
    hashed_df = rows.selectExpr("*", f"xxhash64({keys_sql}) as _bits")
    return hashed_df.selectExpr("*", f"pmod(xxhash64(_bits), {block_count}) as _block")


def _bit_mask_sql(word_col: str) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * _WORD_COLUMNS.index(word_col)}) & 63))"

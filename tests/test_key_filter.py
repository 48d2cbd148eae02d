"""Tests that KeyFilter may return false positives but never false negatives."""

import pytest

from closebell.operators.key_filter import MAX_BLOCKS, KeyFilter
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("held", "max_blocks", "most"),
    [(1000, MAX_BLOCKS, 1300), (1000, 1, 10_000), (0, 1, 0)],
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, held, max_blocks, most
):
    df = spark.range(10_000).selectExpr(
        "id", "id div 10 as stock", "nullif(id % 10, 0) as day"
    )
    keys_df = df.filter(f"id < {held}").selectExpr("int(stock) as stock", "day")
    key_filter = KeyFilter.of(keys_df, ["stock", "day"], max_blocks)
    candidates = collect_sorted_rows(key_filter.candidates(df), "id")
    non_candidates = collect_sorted_rows(key_filter.others(df), "id")
    assert sorted(candidates + non_candidates) == [
        (row_id,) for row_id in range(10_000)
    ]
    assert (
        all(row_id >= held for (row_id,) in non_candidates) and len(candidates) <= most
    )
    assert key_filter.blocks.count() <= max_blocks

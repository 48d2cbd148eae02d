"""Tests that only year partitions fragmented by appends are reclustered, one at a time and without changing any rows."""

from unittest.mock import patch

import pytest

from closebell import Store
from closebell.cli import main
from closebell.operators.keys import compute_content_digest
from closebell.plans import reclustering
from closebell.plans.fact_files import write_facts
from closebell.plans.reclustering import compute_layout_drift, recluster_facts
from closebell.schemas import FACTS
from tests.support import collect_sorted_rows, rows
from tests.test_layout import count_scanned_rows


def append(store: Store, year: int, day_offset: int, num_days: int) -> None:
    """Append bars for 500 stocks over consecutive days."""
    bars_df = store.spark.range(
        500 * day_offset, 500 * (day_offset + num_days)
    ).selectExpr(
        f"{year}000000 + id as price_key",
        "id % 500 as stock_key",
        f"int(date_format(date_add(date'{year}-01-01', int(id div 500)), 'yyyyMMdd')) as date_key",
        "id % 10 as sector_key",
        "bigint(pmod(hash(id), 100000)) as volume",
    )
    store.commit(store.appended(write_facts(store, FACTS.conform(bars_df), slices=1)))


def digest(store: Store) -> str:
    return compute_content_digest(FACTS.conform(store.read(FACTS)))


def test_reclustering_restores_data_skipping_for_drifted_years_only_and_resumes_after_failure(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    for batch in [
        (2023, 0, 100),
        (2023, 100, 1),
        (2024, 0, 20),
        (2024, 20, 10),
        *((2025, n, 1) for n in range(8)),
    ]:
        append(store, *batch)
    digest_before = digest(store)
    paths_2023 = store.partitions(store.table(FACTS))["2023"]
    predicate = "year = 2025 and stock_key = 250"
    assert collect_sorted_rows(
        compute_layout_drift(store), "year", "writes", "files"
    ) == [(2023, 2, 2), (2024, 2, 2), (2025, 8, 8)]
    assert count_scanned_rows(store.read(FACTS).filter(predicate)) == 4000
    assert (
        main(["recluster", store.root, "--dry-run"]) == 0
        and Store(spark, store.root).tables == store.tables
    )

    def fail_write_for_2024(store, bars_df, slices):
        if bars_df.first().year == 2024:
            raise OSError("disk full")
        return write_facts(store, bars_df, slices)

    with patch.object(reclustering, "write_facts", fail_write_for_2024), pytest.raises(
        OSError
    ):
        recluster_facts(store)
    store = Store(spark, store.root)
    assert recluster_facts(store) == [2024] and recluster_facts(store) == []
    assert (
        digest(store) == digest_before
        and store.partitions(store.table(FACTS))["2023"] == paths_2023
    )
    assert 0 < count_scanned_rows(store.read(FACTS).filter(predicate)) < 1600

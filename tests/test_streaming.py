"""Tests that streaming results match a single batch run, regardless of batching, arrival order and restarts."""

import itertools
import os
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from closebell import Store
from closebell.plans.live_tables import (
    LATEST_BARS,
    LIVE_TABLES,
    QUALITY_COUNTERS,
    VOLUME_ALERTS,
    DeltaCompactionReport,
    compact_deltas,
)
from closebell.queries.catalog import QUERIES
from closebell.schemas import (
    COMPANY_LINES,
    FACTS,
    INDUSTRY_CHANGES,
    PRICE_LINES,
    QUARANTINE,
    STAGED_PRICES,
    STOCKS,
    TableSchema,
)
from closebell.streaming import bars
from closebell.streaming.batches import read_landing, read_staged_landing
from closebell.streaming.companies import track_company_versions
from tests import support
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    make_company_row,
    fact,
    rows,
    get_reference_sql,
    stock,
    write_tables,
)

DELIVERY_COUNTER = itertools.count()


def write_landing_file(folder: Path, schema: TableSchema, records: list[dict]) -> None:
    file_index = next(DELIVERY_COUNTER)
    path = folder / f"delivery-{file_index}.parquet"
    support.write_rows(path, schema, records)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def stop_at_next_batch(commit_first: bool):
    """Patch ``Store.commit`` to fail the next micro-batch, just before or just after it is committed."""
    original_commit = Store.commit

    def failing_commit(store, *tables, **kwargs):
        if commit_first:
            original_commit(store, *tables, **kwargs)
        raise OSError("power cut")

    return patch.object(Store, "commit", failing_commit)


def test_landing_csv_files_are_appended_to_facts_exactly_once(spark, tmp_path):
    store = Store(
        spark,
        write_tables(
            tmp_path,
            dim_stock=[stock(1, "AAA")],
            fact_stock_prices=[fact(2, 1, 20240102)],
        ),
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for line_id, symbol in enumerate(["AAA", "ZZZ", "AAA"], start=1):
        line = f"{line_id},2026-05-05T18:00:00,{symbol},2026-05-0{line_id},10,12,9,11,11,1000,1,10,3"
        (landing_dir / f"{line_id}.csv").write_text(
            f"{','.join(PRICE_LINES.columns)}\n{line}\n"
        )
        os.utime(landing_dir / f"{line_id}.csv", (1_700_000_000 + line_id,) * 2)
    for _ in range(2):
        bars.ingest_bars(
            store,
            read_landing(
                spark, str(landing_dir), PRICE_LINES, "csv", files_per_batch=2
            ),
        )
        assert collect_sorted_rows(store.read(FACTS), "price_key", "date_key") == [
            (2, 20240102),
            (3, 20260501),
            (5, 20260503),
        ]
        assert rows(store.read(QUARANTINE), "line_id", "reason") == [
            (2, "unknown_symbol")
        ]


def test_staged_files_are_numbered_in_arrival_order(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for mtime_offset, (name, closes) in enumerate(
        {"d": [1, 2], "c": [3], "b": [4, 5, 6], "a": [7, 8]}.items()
    ):
        lines = [f"AAA,2023-11-13,10,12,9,{close},11,1000,1,10,3" for close in closes]
        (landing_dir / f"{name}.csv").write_text(
            "\n".join([",".join(STAGED_PRICES.columns), *lines])
        )
        os.utime(landing_dir / f"{name}.csv", (1_700_000_000 + mtime_offset,) * 2)
    for job in (bars.track_latest_bars, bars.count_quality):
        job(
            store,
            read_staged_landing(
                spark, str(landing_dir), PRICE_LINES, files_per_batch=2
            ),
        )
    assert rows(LATEST_BARS.read(store), "close_price", "times_seen") == [("8.0000", 8)]
    assert rows(QUALITY_COUNTERS.read(store), "landing_date", "late_rows") == [
        (date(2023, 11, 14), 8)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("name", ["stream_latest_bars", "stream_sector_daily"])
def test_write_amplification_per_batch_is_bounded(spark, sample, tmp_path, name):
    price_rows = (
        pq.read_table(f"{sample}/{PRICE_LINES.name}.parquet")
        .sort_by("landed_at")
        .to_pylist()
    )
    batches = [
        list(group)
        for _, group in itertools.groupby(price_rows, lambda row: row["landed_at"])
    ]
    backlog = [row for batch in batches[:-4] for row in batch]
    Store.working_copy(spark, sample, str(tmp_path / "store")).commit()

    def list_data_files() -> set[Path]:
        return set((tmp_path / "store").glob("*/v*/*.parquet"))

    for batch_index, batch in enumerate(
        [backlog, *batches[-4:], [support.make_price_row(-1, "AAA", "not a date")]]
    ):
        write_landing_file(tmp_path / f"{PRICE_LINES.name}.parquet", PRICE_LINES, batch)
        files_before = list_data_files()
        result_df = QUERIES[name](spark, str(tmp_path), target=str(tmp_path / "store"))
        assert sum(
            pq.read_metadata(file).num_rows for file in list_data_files() - files_before
        ) <= 2 * len(batch)
        if batch_index in (0, 2):
            store = Store(spark, str(tmp_path / "store"))
            compact_deltas(store)
            assert not any(
                store.table(live_table.deltas).paths for live_table in LIVE_TABLES
            )
    assert_matches_sql(result_df, sample, get_reference_sql(name))


def test_delta_compaction_is_atomic_and_idempotent(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path / "store", dim_stock=[stock(1, "AAA")]))
    live_tables = (LATEST_BARS, VOLUME_ALERTS, QUALITY_COUNTERS)

    def ingest_price_row(line_id: int, trade_date: str) -> None:
        price_row = support.make_price_row(
            line_id, "AAA", trade_date, volume=f"{line_id}e9", landed_at=None
        )
        write_landing_file(tmp_path / "landing", PRICE_LINES, [price_row])
        for job in (
            bars.track_latest_bars,
            bars.raise_volume_alerts,
            bars.count_quality,
        ):
            job(store, read_landing(spark, str(tmp_path / "landing"), PRICE_LINES))

    def collect_live_rows() -> list:
        return [
            collect_sorted_rows(live_table.read(Store(spark, store.root)))
            for live_table in live_tables
        ]

    ingest_price_row(1, "2024-01-02")
    ingest_price_row(2, "2024-01-02")
    rows_before = collect_live_rows()
    with support.failing_write(VOLUME_ALERTS.base.name):
        compact_deltas(store)
    assert collect_live_rows() == rows_before and LATEST_BARS.pending_deltas(store) == 2

    reports = [report for report in compact_deltas(store) if report.deltas_before]
    assert reports == [
        DeltaCompactionReport(live_table.schema.name, 2, row_count, 0, 1)
        for live_table, row_count in zip(live_tables, (2, 1, 2))
    ]
    compacted_tables = dict(store.tables)
    assert collect_live_rows() == rows_before and not any(
        report.deltas_before for report in compact_deltas(store)
    )
    assert store.tables == compacted_tables

    ingest_price_row(3, "2024-01-02")
    compact_deltas(store)
    assert rows(store.read(LATEST_BARS.base), "line_id", "times_seen") == [(3, 3)]
    assert rows(store.read(VOLUME_ALERTS.base), "line_id", "volume") == [(1, 10**9)]
    assert rows(store.read(QUALITY_COUNTERS.base), "landing_date", "total_rows") == [
        (None, 3)
    ]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path / "store"))
    store.commit(marks={"stream.latest_bars": 0})
    write_landing_file(tmp_path / "landing", PRICE_LINES, [])
    with pytest.raises(RuntimeError, match="checkpoint"):
        bars.track_latest_bars(
            store, read_landing(spark, str(tmp_path / "landing"), PRICE_LINES)
        )


class TestCompanyVersions:
    @pytest.fixture(autouse=True)
    def warehouse(self, spark, tmp_path):
        self.store = Store(
            spark,
            write_tables(
                tmp_path / "store", dim_stock=[stock(1, "AAA"), stock(2, "BBB")]
            ),
        )
        self.landing = tmp_path / "landing"

    def deliver(self, row_id: int, month: int, industry: str) -> list[tuple]:
        write_landing_file(
            self.landing,
            COMPANY_LINES,
            [make_company_row(row_id, "AAA", date(2026, month, 1), industry=industry)],
        )
        track_company_versions(
            self.store, read_landing(self.store.spark, str(self.landing), COMPANY_LINES)
        )
        new_versions_df = (
            self.store.read(STOCKS).filter("stock_key > 2").orderBy("version")
        )
        return rows(
            new_versions_df.selectExpr("stock_key", "month(effective_from)", "industry")
        )

    def test_late_arriving_row_is_inserted_in_date_order_without_reusing_surrogate_keys(
        self,
    ):
        (march,) = self.deliver(1, 3, "Wells")
        january, march_after = self.deliver(2, 1, "Mines")
        assert (
            march_after == march
            and january[1:] == (1, "Mines")
            and january[0] > march[0]
        )
        january_after, february = self.deliver(3, 2, "Wells")
        assert (
            january_after == january
            and february[1:] == (2, "Wells")
            and february[0] > january[0]
        )

"""Tests that filters skip most stored facts and summaries, and that updates keep table file lists short."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import Store, Warehouse
from closebell.operators import layout
from closebell.plans import facts, maintenance, summaries
from closebell.reports.lookups import (
    MONTHLY,
    find_high_volume_facts,
    find_facts_by_keys,
)
from closebell.reports.skipping import skipping_report
from closebell.reports.summaries import STOCK_MONTHLY
from closebell.schemas import FACTS, PRICE_LINES
from closebell.sources.literals import create_literal_df
from tests.support import (
    TODAY,
    collect_sorted_rows,
    fact,
    make_price_row,
    rows,
    settings,
    stock,
    write_tables,
)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows scanned after partition pruning and data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        count_df = df.groupBy().count()
        count_df.collect()
    scans = count_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def test_filter_on_any_key_skips_most_facts_after_compaction(spark, tmp_path):
    total_rows = 1_200_000
    bars_df = spark.range(total_rows).selectExpr(
        "id as price_key",
        "id % 3000 as stock_key",
        "int(date_format(date_add(date'2022-01-01', int(id div 3000 * 2.7)), 'yyyyMMdd')) as date_key",
        "pmod(hash(id % 3000, 1), 10) as sector_key",
        "pmod(hash(id % 3000, 2), 5) as cap_tier_key",
        "greatest(pmod(hash(id % 3000, 3), 100) - 96, 0) as country_key",
        "bigint(1e6 / (pmod(hash(id), 100000) + 1) * 100000) as volume",
    )
    store = Store(spark, str(tmp_path))
    store.commit(store.write(FACTS.name, FACTS.conform(bars_df)))
    maintenance.lay_out_facts(store)
    assert maintenance.compact_tables(store) > 3 == len(store.read(FACTS).inputFiles())

    filters = [
        {"first": date(2023, 3, 1), "last": date(2023, 3, 31)},
        *(
            {key: 2}
            for key in ("stock_key", "sector_key", "cap_tier_key", "country_key")
        ),
    ]
    scan_ratios = [
        count_scanned_rows(find_facts_by_keys(Warehouse.of(store), **kwargs))
        / total_rows
        for kwargs in filters
    ]
    assert all(0 < ratio < 0.4 for ratio in scan_ratios), scan_ratios

    wh = Warehouse.of(store)
    rows_in_year = find_facts_by_keys(wh, date(2023, 1, 1), date(2023, 12, 31)).count()
    for start_date, end_date in [
        (date(2023, 3, 14),) * 2,
        *((date(2023, month, 1), date(2023, month, 28)) for month in (1, 6, 11)),
    ]:
        assert (
            0
            < count_scanned_rows(find_facts_by_keys(wh, start_date, end_date))
            < rows_in_year / 3
        )
    assert (
        0
        < count_scanned_rows(find_high_volume_facts(wh, 500_000_000))
        < 0.03 * total_rows
    )


def test_data_skipping_within_year_partitions_matches_report(spark, data_root):
    store = Store.working_copy(spark, str(data_root / "sf0.1"))
    assert set(rows(skipping_report(store), "share_read")) == {(1.0,)}
    maintenance.lay_out_facts(store)
    maintenance.compact_tables(store)
    wh = Warehouse.of(store)
    report = dict(rows(skipping_report(store), "lookup", "share_read"))
    rows_in_year = find_facts_by_keys(wh, date(2025, 1, 1), date(2025, 12, 31)).count()
    assert (
        count_scanned_rows(find_facts_by_keys(wh, date(2025, 3, 1), date(2025, 3, 31)))
        < rows_in_year / 3
    )
    assert (
        report["heavy_volume"] < 0.03
        and report["stock"] < 0.2
        and max(report["sector"], report["tier"]) < 0.5
    )

    tier_counts = rows(
        wh.facts.dropna(subset="cap_tier_key").groupBy("cap_tier_key").count()
    )
    weighted_scanned_rows = sum(
        count * count_scanned_rows(wh.facts.filter(f"cap_tier_key = {key}"))
        for key, count in tier_counts
    )
    assert report["tier"] == pytest.approx(
        weighted_scanned_rows
        / sum(count for _, count in tier_counts)
        / wh.facts.count(),
        abs=0.01,
    )


def test_adjacent_cells_on_clustering_curve_differ_in_one_key(spark):
    key_exprs = [
        "id % 2 as country_key",
        "id div 2 % 2 as cap_tier_key",
        "id div 4 % 4 as sector_key",
    ]
    bars_df = spark.range(64).selectExpr(
        *key_exprs,
        "int(20240101 + id div 16 * 300) as date_key",
        "1L stock_key",
        "1L volume",
    )
    stats = bars_df.agg(*layout.profile()).first().asDict() | {"profiled_rows": 10**9}
    cells = rows(bars_df.orderBy(F.expr(layout.FactLayout.of(stats).position)))
    assert all(sum(a != b for a, b in zip(*pair)) == 1 for pair in pairwise(cells))


def test_large_monthly_summary_skips_data_by_period_sector_and_symbol(spark, tmp_path):
    total_rows = 240_000
    monthly_df = spark.range(total_rows).selectExpr(
        "2021 + id div 48000 as year",
        "1 + id div 4000 % 12 as month",
        "concat('S', id % 4000) as symbol",
        "concat('Sector ', id % 10) as sector_name",
    )
    store = Store(spark, str(tmp_path))
    summaries.refresh_summaries(
        store, {STOCK_MONTHLY: lambda wh: monthly_df.repartition(5)}
    )
    maintenance.compact_tables(store)
    for filters in (
        {"year": 2023, "month": 3},
        {"sector_name": "Sector 4"},
        {"symbol": "S2500"},
    ):
        assert (
            0
            < count_scanned_rows(MONTHLY.rows(Warehouse.of(store), **filters))
            < 0.25 * total_rows
        )


@pytest.fixture
def many_files(spark, tmp_path) -> Store:
    date_keys = [
        year * 10_000 + month * 100 + 2
        for year in range(2019, 2026)
        for month in (1, 12)
    ]
    bars = [
        fact(100 * date_key + stock_key, stock_key, date_key)
        for stock_key in range(20)
        for date_key in (*date_keys, 20190230)
    ]
    store = Store(
        spark,
        write_tables(tmp_path, dim_stock=[stock(1, "AAA")], fact_stock_prices=bars),
    )
    store.commit(facts.write_facts(store, store.read(FACTS), slices=30))
    return store


def get_years_listed_by_file(store: Store) -> set[str]:
    return {
        path.split("/")[-2]
        for path in store.table(FACTS).paths
        if path.endswith(".parquet")
    }


def test_upsert_of_late_and_new_bars_lists_files_only_for_affected_years(many_files):
    incoming_rows = [
        make_price_row(1, "AAA", "2020-01-02"),
        make_price_row(2, "AAA", "2025-12-02"),
    ]
    facts.upsert_bars(
        many_files, create_literal_df(many_files.spark, PRICE_LINES.ddl, incoming_rows)
    )
    assert get_years_listed_by_file(many_files) == {"year=2020", "year=2025"}
    assert many_files.read(FACTS).count() == 300


def test_retention_drops_year_partitions_but_keeps_facts_with_invalid_dates(many_files):
    partitions_before = set(many_files.partitions(many_files.table(FACTS)).values())
    assert maintenance.apply_retention(many_files, date(2025, 12, 31)) == 80
    assert (
        set(many_files.partitions(many_files.table(FACTS)).values()) < partitions_before
    )
    assert maintenance.apply_retention(many_files, TODAY) == 20
    assert get_years_listed_by_file(many_files) <= {"year=2021"}
    assert collect_sorted_rows(
        many_files.read(FACTS)
        .filter("date_key < 20220000")
        .select("date_key")
        .distinct()
    ) == [
        (20190230,),
        (20211202,),
    ]

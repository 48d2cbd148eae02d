"""Tests for the query plan properties that determine scalability on large tables."""

import re
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from closebell import Warehouse
from closebell.operators.facts import validate_bars, get_rejected_bars
from closebell.plans.fact_files import write_facts
from closebell.reports import analytics, dashboard, pages, summaries, verification
from closebell.reports.lookups import find_facts_by_keys
from closebell.schemas import FACTS, PRICE_LINES, STOCKS
from tests.support import LARGE_DATA_CONF, TODAY, collect_sorted_rows, settings


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        no_truncation_conf = {
            "spark.sql.maxMetadataStringLength": 999,
            "spark.sql.debug.maxToStringFields": 99,
        }
        with settings(df.sparkSession, no_truncation_conf):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def wh(spark, sample) -> Warehouse:
    return Warehouse.open(spark, sample)


def count_fact_scans(wh: Warehouse, report: Callable[[Warehouse], DataFrame]) -> int:
    """Count fact table scans in the report's plan and in the plans of its intermediate checkpoints."""
    df_class = type(wh.facts)
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        dfs = [report(wh), *(call.args[0] for call in checkpoint_spy.call_args_list)]
    with settings(wh.facts.sparkSession, {"spark.sql.maxMetadataStringLength": 999}):
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in dfs]
    return "".join(plans).count(f"{FACTS.name}.parquet")


@pytest.mark.parametrize(
    "report",
    [
        *analytics.QUARTERLY_REPORTS,
        analytics.monthly_sector_volume,
        summaries.stock_monthly_summary,
        summaries.tier_quarterly_summary,
        dashboard.top_stocks,
        dashboard.top_volume_stocks,
        dashboard.exchange_breakdown,
        dashboard.insight_tier_sharpe,
    ],
)
def test_facts_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, wh, plan, report
):
    with settings(spark, LARGE_DATA_CONF):
        plan_above_scan, _ = plan(report(wh)).split(f"{FACTS.name}.parquet")
    assert re.findall(r"Exchange|Join|Aggregate", plan_above_scan)[-1] == "Aggregate"


@pytest.mark.parametrize(
    ("report", "with_broadcasts", "without"),
    [
        (lambda wh: dashboard.kpis(wh, TODAY), 1, 1),
        (lambda wh: verification.verification_report(wh, TODAY, strict=True), 2, 2),
        (summaries.sector_daily_summary, 1, 3),
    ],
)
def test_number_of_fact_scans(spark, wh, report, with_broadcasts, without):
    assert count_fact_scans(wh, report) == with_broadcasts
    with settings(spark, LARGE_DATA_CONF):
        assert count_fact_scans(wh, report) == without


def test_uses_broadcast_anti_join_when_only_non_current_keys_fit_threshold(
    spark, wh, plan
):
    unreferenced_stocks_df = spark.range(-9000, -1000).selectExpr(
        "id as stock_key", "string(id) as symbol", "true as is_current"
    )
    stocks_df = wh.stocks.unionByName(unreferenced_stocks_df, allowMissingColumns=True)
    large_wh = Warehouse(
        wh.names, lambda name: stocks_df if name == STOCKS.name else wh.table(name)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        summary_df = summaries.sector_daily_summary(large_wh)
        assert re.search(
            r"BroadcastHashJoin .* LeftAnti", plan(summary_df)
        ) and "_lane" not in plan(summary_df)
        assert count_fact_scans(large_wh, summaries.sector_daily_summary) == 2
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        summaries.sector_daily_summary(wh)
    )


def test_sector_key_filter_is_pushed_down_to_scan(wh, plan):
    plan_text = plan(
        dashboard.price_trend_filtered(wh, sector="Technology"), "formatted"
    )
    assert (
        re.search(r"PushedFilters: .*(In|EqualTo)\(sector_key", plan_text)
        and "Join" not in plan_text
    )


def test_unbounded_tables_are_not_broadcast_without_size_check(spark, wh, plan):
    with settings(spark, LARGE_DATA_CONF):
        for df in (
            analytics.top_volume_days(wh),
            summaries.sector_daily_summary(wh),
            validate_bars(wh.table(PRICE_LINES.name), wh.stocks),
        ):
            assert set(re.findall(r"BroadcastHashJoin \[([a-z_]+)", plan(df))) <= {
                "_key_hash",
                "sector_key",
            }


def test_scan_prunes_columns_and_pushes_down_date_filter(wh, plan):
    plan_text = plan(dashboard.price_trend(wh, TODAY), "formatted")
    assert "ReadSchema: struct<date_key:int,close_price:decimal(12,4)>" in plan_text
    assert "GreaterThanOrEqual(date_key,20230506)" in plan_text


def test_each_column_is_parsed_once_even_when_filtered(wh, plan):
    plan_text = plan(
        get_rejected_bars(validate_bars(wh.table(PRICE_LINES.name), wh.stocks)),
        "formatted",
    )
    assert plan_text.count("regexp_extract(") == 10 and "Python" not in plan_text


def test_only_dashboard_trend_datasets_rescan_facts(wh, plan):
    builders = pages.get_dataset_builders(wh, TODAY)
    datasets_scanning_facts = {
        name
        for name, build in builders.items()
        if f"{FACTS.name}.parquet" in plan(build())
    }
    assert datasets_scanning_facts == {"price-trend", "price-trend-filtered"}

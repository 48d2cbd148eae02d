"""Tests for model fits and estimates, checked against NumPy on the same rows and against their stated error bounds."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from closebell import Warehouse
from closebell.functions.dates import to_date_key
from closebell.operators.clustering import k_means
from closebell.queries.shared_sql import FACTS_CTE
from closebell.reports import models, sketches
from closebell.sources.literals import create_literal_df
from tests.support import (
    collect_sorted_rows,
    fact,
    approx_row,
    rows,
    stock,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def series(
    spark, tmp_path, returns: dict[str, list[float]], **stock_columns: list
) -> Warehouse:
    """Build a warehouse with one time series of daily returns per symbol."""
    stocks = [
        stock(
            key, symbol, **{name: values[key] for name, values in stock_columns.items()}
        )
        for key, symbol in enumerate(returns)
    ]
    facts = [
        fact(
            key * 1000 + day,
            key,
            to_date_key(date(2024, 1, 1) + timedelta(day)),
            daily_return_pct=value,
            volume=10**key,
        )
        for key, values in enumerate(returns.values())
        for day, value in enumerate(values)
    ]
    return Warehouse.open(
        spark, write_tables(tmp_path, dim_stock=stocks, fact_stock_prices=facts)
    )


def assert_valid_clusters(points: np.ndarray, cluster_labels: np.ndarray) -> None:
    """Assert that the labels form a valid k-means clustering. ``points`` must be sorted by their last coordinate."""
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert sorted(set(cluster_labels)) == list(range(num_clusters))
    scaled = (points - points.mean(0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(0), 1
    )

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [scaled[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((scaled[:, None] - centroids) ** 2).sum(2)

    def squared_errors(labels: np.ndarray) -> np.ndarray:
        return squared_distances(labels)[
            np.arange(len(labels)), np.unique(labels, return_inverse=True)[1]
        ]

    assert (
        np.mean(
            squared_errors(cluster_labels)
            <= squared_distances(cluster_labels).min(1) + 1e-12
        )
        >= 0.99
    )
    assert (
        squared_errors(cluster_labels).sum()
        <= squared_errors(5 * np.arange(len(points)) // len(points)).sum() + 1e-9
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 2.0)],
        [(0.1, 0.7)] * 12,
        [(0.1, 1.0)] * 9 + [(0.3, 1.0), (0.7, 1.0)],
        [(0.1, 0.1)] * 40
        + [(1.0, 0.2), (2.0, 0.2), (3.0, 0.3), (9.0, 0.3), (9.5, 0.3)],
        [
            (random.Random(n).gauss(0, 1), n % 7 + random.Random(-n).random())
            for n in range(600)
        ],
    ],
    ids=["single", "identical", "three distinct", "mostly identical", "many"],
)
def test_k_means_avoids_empty_clusters_regardless_of_partitioning(spark, points):
    point_rows = [
        {"id": point_id, "x": x, "y": y} for point_id, (x, y) in enumerate(points)
    ]
    df = create_literal_df(spark, "id int, x double, y double", point_rows)
    assignments = rows(k_means(df, ["x", "y"], ["y", "id"], 5).orderBy("y", "id"))
    assert_valid_clusters(
        np.array(assignments)[:, 1:3], np.array(assignments)[:, 3].astype(int)
    )
    assert (
        rows(k_means(df.repartition(3), ["x", "y"], ["y", "id"], 5).orderBy("y", "id"))
        == assignments
    )


def test_market_sensitivity_is_undefined_for_zero_variance(spark, tmp_path):
    periodic_returns = [0.1 * (day % 3) for day in range(30)]
    rounded_returns = [round(value, 1) for value in periodic_returns]
    varying_market_wh = series(
        spark,
        tmp_path / "a",
        {"FLAT": [0.3] * 30, "WAVE": rounded_returns, "IDLE": [None] * 30},
    )
    assert collect_sorted_rows(models.market_sensitivity(varying_market_wh)) == [
        approx_row(("FLAT", 30, 0.3, 0.0, None)),
        approx_row(("WAVE", 30, -0.3, 2.0, 1.0)),
    ]
    flat_market_wh = series(
        spark,
        tmp_path / "b",
        {
            "DOWN": [round(0.7 - value, 1) for value in periodic_returns],
            "UP": rounded_returns,
        },
    )
    assert collect_sorted_rows(models.market_sensitivity(flat_market_wh)) == [
        ("DOWN", 30, None, None, None),
        ("UP", 30, None, None, None),
    ]


@pytest.mark.parametrize(
    "caps",
    [[7, 70, 700, 7000], [5, 5, 5, 5], [3, 8, None, 0]],
    ids=["collinear", "constant", "few"],
)
def test_rank_deficient_fit_returns_nulls(spark, tmp_path, caps):
    returns = {
        symbol: [day % (key + 2) for day in range(30)]
        for key, symbol in enumerate("ABCD")
    }
    fit_df = models.size_liquidity_model(
        series(spark, tmp_path, returns, market_cap=caps)
    )
    assert rows(fit_df) == [(sum(map(bool, caps)), None, None, None, None)]


def test_r_squared_is_null_for_constant_target(spark, tmp_path):
    returns = dict.fromkeys("ABCD", [day % 3 for day in range(30)])
    fit = models.size_liquidity_model(
        series(spark, tmp_path, returns, market_cap=[5, 900, 20, 7])
    ).first()
    assert fit[2:] == approx_row((0.0, 0.0, None))


def test_forecast_beats_naive_baseline_on_holdout_set(spark, sample):
    errors = models.forecast_swings(Warehouse.open(spark, sample)).errors().first()
    assert errors.bars >= 1000 and errors.model_error <= 0.88 * errors.baseline_error


@pytest.mark.parametrize("examples", [0, 59, 60])
def test_forecast_uses_same_ridge_fit_for_any_training_set_size(spark, examples):
    weights = models._fit_ridge(
        spark.range(examples).selectExpr("0D as swing_20", "1D as label"), ["swing_20"]
    )
    assert weights == pytest.approx(
        {"intercept": examples / (examples + 10), "swing_20": 1}
    )


def test_forecast_has_no_lookahead_bias(spark, sample):
    wh = Warehouse.open(spark, sample)
    perturbed_df = wh.facts.selectExpr(
        "* except (high_price)",
        "high_price * if(date_key >= 20250303, 2, 1) as high_price",
    )
    comparable_df = perturbed_df.filter(
        "date_key < 20250303 or high_price >= 2 * low_price"
    )
    perturbed_wh = Warehouse.from_frames(
        {"fact_stock_prices": comparable_df, "dim_stock": wh.stocks}
    )

    def collect_predictions_through_cutoff(warehouse: Warehouse) -> list[tuple]:
        predictions_df = models.forecast_swings(warehouse).predictions
        return collect_sorted_rows(
            predictions_df.filter("full_date <= '2025-03-03'"),
            "symbol",
            "full_date",
            "predicted_swing",
        )

    assert collect_predictions_through_cutoff(perturbed_wh) == [
        approx_row(row) for row in collect_predictions_through_cutoff(wh)
    ]


def test_merged_sketches_stay_small_and_accurate(spark):
    trades_df = spark.range(600_000).selectExpr(
        "'S' sector_name", "2024 year", "id % 7 month", "id % 200000 s"
    )
    trades_df.createOrReplaceTempView("trades")
    monthly_df = spark.sql(
        f"select sector_name, year, month, count(*) as records, {sketches.distinct_sketch('s', 'bigint')} as symbols"
        " from trades group by all"
    )
    assert monthly_df.selectExpr("max(length(symbols))").first()[0] < 17_000
    grand_total = (
        sketches.active_stocks(monthly_df)
        .filter("sector_name is null and year is null")
        .first()
    )
    assert (
        grand_total.records == 600_000
        and grand_total.active_stocks == pytest.approx(200_000, rel=0.05)
    )

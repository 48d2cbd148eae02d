"""Statistical models of stock behaviour, fitted on each symbol's deduplicated daily bars."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.clustering import k_means
from closebell.operators.versions import get_current_versions
from closebell.reports import measures as m
from closebell.reports.measures import CLOSE, HIGH, LOW, RETURN, VOLUME, Measures
from closebell.reports.star import get_symbol_bars
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Warehouse

# Minimum sample size: stocks with fewer bars have too little data to model.
MIN_BARS = 30
TRAIN_BEFORE = date(2025, 1, 1)

# Lookback windows, in bars, for the rolling mean swing features.
_SWING_LOOKBACKS = (1, 5, 20, 100)
# Offset in percentage points, added before the log transform so that zero-range days stay finite.
_SWING_FLOOR = 0.1
# The largest swing possible with stored prices; caps predictions so that they stay finite for extreme outliers.
_MAX_SWING = 10**14
# Prior weights and the regularization strength towards them, roughly equivalent to that many training bars.
_PRIOR_WEIGHTS = {"swing_20": 1.0}
_RIDGE_PENALTY = 10.0


def risk_return_clusters(
    wh: Warehouse, k: int = 5, min_bars: int = MIN_BARS
) -> DataFrame:
    """Assign each stock to one of ``k`` clusters by mean return and volatility, using k-means."""
    measures = Measures(
        bars=m.rows(), avg_return=m.mean(RETURN, 4), volatility=m.unrounded_volatility()
    )
    stocks = measures.by(
        get_symbol_bars(wh, RETURN).dropna(subset=RETURN), "symbol"
    ).filter(F.col("bars") >= min_bars)
    return k_means(
        stocks.drop("bars"),
        ["avg_return", "volatility"],
        band_order=["volatility", "symbol"],
        k=k,
    )


def market_sensitivity(wh: Warehouse, min_bars: int = MIN_BARS) -> DataFrame:
    """Regress each stock's daily return on the mean market return. A ``beta`` below 1 indicates a defensive stock."""
    bars = materialize(
        get_symbol_bars(wh, RETURN)
        .dropna(subset=RETURN)
        .select("symbol", "date_key", RETURN)
    )
    # One row per calendar day, so it is safe to broadcast.
    market_returns = Measures(market=m.unrounded_mean(RETURN)).by(bars, "date_key")
    market_varies = "min(market) < max(market)"
    stock_varies = f"min({RETURN}) < max({RETURN})"
    return (
        bars.join(F.broadcast(market_returns), "date_key")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.expr(
                f"if({market_varies}, regr_intercept({RETURN}, market), null) as alpha"
            ),
            F.expr(f"if({market_varies}, regr_slope({RETURN}, market), null) as beta"),
            F.expr(
                f"if({market_varies} and {stock_varies}, regr_r2({RETURN}, market), null) as r_squared"
            ),
        )
        .filter(F.col("bar_count") >= min_bars)
    )


def size_liquidity_model(wh: Warehouse, min_bars: int = MIN_BARS) -> DataFrame:
    """Return one row with the OLS fit of risk-adjusted return on log market cap and log mean volume.

    With two features, the fit has a closed form in the covariances, which a single aggregation computes. The fit is
    null if there is no unique solution.
    """
    measures = Measures(
        bars=m.rows(),
        mean_return=m.unrounded_mean(RETURN),
        volatility=m.unrounded_volatility(),
        mean_volume=m.unrounded_mean(VOLUME),
    )
    traded_bars = get_symbol_bars(wh, RETURN, VOLUME).filter(
        f"{RETURN} is not null and {VOLUME} > 0"
    )
    observations = (
        measures.by(traded_bars, "symbol")
        .join(get_current_versions(wh.stocks).select("symbol", "market_cap"), "symbol")
        .filter(f"bars >= {int(min_bars)} and volatility > 0 and market_cap > 0")
        .selectExpr(
            "mean_return / volatility as y",
            "log10(market_cap) as s",
            "log10(mean_volume) as l",
        )
    )
    moments = observations.selectExpr(
        "count(*) as num_stocks",
        *(f"avg({name}) as {name}" for name in "ysl"),
        *(
            f"if(min({name}) < max({name}), var_pop({name}), 0) as {name}{name}"
            for name in "ysl"
        ),
        *(f"covar_pop({pair[0]}, {pair[1]}) as {pair}" for pair in ("sl", "sy", "ly")),
    )
    # Use a tolerance: with collinear features, floating-point error leaves the determinant near 0, not exactly 0.
    determinant = "if(num_stocks > 2 and ss * ll - sl * sl > 1e-12 * ss * ll, ss * ll - sl * sl, null)"
    coefficients = moments.selectExpr(
        "*",
        f"(ll * sy - sl * ly) / {determinant} as size_coefficient",
        f"(ss * ly - sl * sy) / {determinant} as liquidity_coefficient",
    )
    return coefficients.selectExpr(
        "num_stocks",
        "y - size_coefficient * s - liquidity_coefficient * l as intercept",
        "size_coefficient",
        "liquidity_coefficient",
        "try_divide(size_coefficient * sy + liquidity_coefficient * ly, yy) as r_squared",
    )


@dataclass(frozen=True)
class SwingForecast:
    """Predictions for the held-out bars, and the model weights keyed by feature name, including ``intercept``."""

    predictions: DataFrame
    weights: dict[str, float]

    def errors(self) -> DataFrame:
        """Return one row with the mean absolute error of the model and of a naive previous-swing baseline."""
        return self.predictions.selectExpr(
            "count(*) as bars",
            "avg(abs(predicted_swing - actual_swing)) as model_error",
            "avg(abs(previous_swing - actual_swing)) as baseline_error",
        )


def forecast_swings(wh: Warehouse, train_before: date = TRAIN_BEFORE) -> SwingForecast:
    """Train on bars before ``train_before`` and predict each later bar's swing (high-low range as a percent of close).

    Volatility clusters over time, so the model regresses on the stock's rolling mean swings over short and long
    lookback windows, its previous return and its previous volume. Fitting in log space targets the median, which
    minimises absolute error. The weights are regularized towards a prior that predicts the recent mean, and deviate
    from it only as far as the training data supports.
    """
    symbol_window = "partition by symbol order by full_date"
    preceding_count = f"(row_number() over ({symbol_window}) - 1)"

    def trailing_mean(running_sum: str, lookback: int) -> str:
        window_sum = f"lag({running_sum}) over ({symbol_window}) - lag({running_sum}, {lookback + 1}, 0) over ({symbol_window})"
        return f"try_divide({window_sum}, least({preceding_count}, {lookback}))"

    features = {
        **{
            f"swing_{lookback}": trailing_mean("swings", lookback)
            for lookback in _SWING_LOOKBACKS
        },
        "last_move": f"log1p(abs(coalesce(lag({RETURN}) over ({symbol_window}), 0)))",
        "last_activity": f"{trailing_mean('volumes', 1)} - {trailing_mean('volumes', 20)}",
    }
    examples = materialize(
        get_symbol_bars(wh, HIGH, LOW, CLOSE, RETURN, VOLUME)
        .filter(f"{LOW} > 0 and {CLOSE} > 0 and {HIGH} >= {LOW}")
        .selectExpr(
            "*", f"double({HIGH} - {LOW}) / double({CLOSE}) * 100 as actual_swing"
        )
        .selectExpr("*", f"ln(actual_swing + {_SWING_FLOOR}D) as label")
        .selectExpr(
            "*",
            f"sum(label) over ({symbol_window} rows unbounded preceding) as swings",
            f"sum(log1p(greatest({VOLUME}, 0))) over ({symbol_window} rows unbounded preceding) as volumes",
        )
        .selectExpr(
            "symbol",
            "full_date",
            "actual_swing",
            f"lag(actual_swing) over ({symbol_window}) as previous_swing",
            "label",
            *(f"{sql} as {name}" for name, sql in features.items()),
        )
        .dropna(subset="previous_swing")
    )
    is_training = F.col("full_date") < F.lit(train_before)
    weights = _fit_ridge(examples.filter(is_training), list(features))
    log_prediction = " + ".join(
        f"{weight!r}D * {1 if name == 'intercept' else name}"
        for name, weight in weights.items()
    )
    predictions = examples.filter(~is_training).selectExpr(
        "symbol",
        "full_date",
        "actual_swing",
        "previous_swing",
        f"greatest(least(exp({log_prediction}) - {_SWING_FLOOR}D, {_MAX_SWING}D), 0D) as predicted_swing",
    )
    return SwingForecast(predictions, weights)


def _fit_ridge(examples: DataFrame, features: list[str]) -> dict[str, float]:
    """Fit ridge regression weights for ``label``, shrunk towards the prior. Empty input yields the prior weights.

    A single aggregation computes the normal equations, so only a few dozen numbers are collected for any input size.
    """
    names = ["intercept", *features]
    terms = ["1D", *features]
    sum_exprs = [
        ", ".join(
            f"coalesce(sum({row_term} * {col_term}), 0)"
            for col_term in (*terms, "label")
        )
        for row_term in terms
    ]
    equations = np.array(
        examples.selectExpr(*(f"array({row})" for row in sum_exprs)).first()
    )
    prior = np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in names])
    penalty = _RIDGE_PENALTY * np.eye(len(names))
    return dict(
        zip(
            names,
            np.linalg.solve(
                equations[:, :-1] + penalty, equations[:, -1] + penalty @ prior
            ).tolist(),
        )
    )

"""Approximate aggregations using bounded-size sketches, which merge map-side regardless of data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.reports import measures as m
from closebell.reports.measures import RETURN, Measures
from closebell.reports.star import (
    SECTOR,
    STOCK,
    get_dated_facts,
    join_facts_to_dimensions,
    star,
)
from closebell.sources.warehouse import Warehouse

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def distinct_sketch(column: str, data_type: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values in a column of type ``data_type``."""
    # Hash other types first: hll_sketch_agg supports few types besides integers, and ignores empty strings.
    value_expr = (
        column
        if data_type in ("int", "bigint")
        else f"if({column} is null, null, xxhash64({column}))"
    )
    return f"hll_sketch_agg({value_expr}, {SKETCH_BITS})"


def return_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and tail daily returns per sector and year, within a relative rank error of ``1 / accuracy``."""
    returns = join_facts_to_dimensions(
        wh, get_dated_facts(wh).dropna(subset=RETURN), SECTOR
    )
    estimates = returns.groupBy("sector_name", "year").agg(
        F.count("*").alias("return_count"),
        F.percentile_approx(RETURN, list(QUANTILES.values()), accuracy).alias("at"),
    )
    return estimates.selectExpr(
        "*", *(f"at[{index}] as {name}" for index, name in enumerate(QUANTILES))
    ).drop("at")


def monthly_symbol_sketches(wh: Warehouse) -> DataFrame:
    """Return the fact count and a HyperLogLog sketch of symbols per sector and month, for current stock versions."""
    measures = Measures(
        records=m.rows(), symbols=m.Measure(distinct_sketch("symbol", "string"))
    )
    partials = star(
        wh, get_dated_facts(wh), measures, STOCK, SECTOR, by=["year", "month"]
    )
    return partials.groupBy("sector_name", "year", "month").agg(*measures.final)


def active_stocks(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into distinct symbol estimates per month, year and all time, by sector and overall.

    Distinct counts are not additive, but sketches can be merged. Rolled-up columns are null in subtotal rows.
    """
    keys = ("sector_name", "year", "month")
    grouping_sets = [
        (*sector, *period)
        for sector in (["sector_name"], [])
        for period in (["year", "month"], ["year"], [])
    ]
    return sketches.groupingSets(grouping_sets, *keys).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("active_stocks"),
    )

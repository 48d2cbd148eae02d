"""Deterministic k-means for a small number of numeric columns.

MLlib's ``KMeans`` samples its initial centroids per partition, so its results depend on the file layout, and it can
produce empty clusters. This implementation initialises from equal-sized bands along one feature and aggregates in
decimals, so the same rows always produce the same clusters, which are never worse than the initial bands.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.ordering import with_global_row_number
from closebell.sources.scratch import materialize

MAX_ITERATIONS = 500

type Point = tuple[float, ...]


def k_means(
    df: DataFrame,
    features: Sequence[str],
    band_order: Sequence[str],
    k: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` by clustering on the standardised ``features``, which must not be null.

    Produces ``k`` non-empty clusters unless there are fewer distinct points. Each iteration runs one aggregation that
    returns ``k`` rows. The algorithm converges when the fraction of rows that would be reassigned is at most
    ``tolerance``; until then, within-cluster variance decreases with every iteration.
    """
    points_df = materialize(df)
    row_count, *variances = points_df.selectExpr(
        "count(*)",
        *(f"if(min({name}) = max({name}), 0, var_pop({name}))" for name in features),
    ).first()
    if not row_count:
        return points_df.selectExpr(*df.columns, "0 as cluster_id")
    # Round to 12 significant digits so that task completion order doesn't affect the weights.
    weights = {
        name: float(f"{1 / variance:.12g}") if variance else 0.0
        for name, variance in zip(features, variances)
    }

    point_expr = f"array({', '.join(f'double({name})' for name in features)})"
    centroid_expr = f"array({', '.join(f'double(avg(cast({name} as decimal(24,14))))' for name in features)})"
    ranked_df = with_global_row_number(points_df, band_order, "_position")
    bands_df = ranked_df.groupBy(
        F.expr(f"(_position - 1) * {k} div {row_count} as band")
    ).agg(F.expr(f"{centroid_expr} as centre"))
    centroids = [tuple(band.centre) for band in sorted(bands_df.collect())]

    # SQL for the previous iteration's assignment, if it left no cluster empty. Used to count reassigned rows.
    prev_assignment = None
    for _ in range(MAX_ITERATIONS):
        assigned_df = points_df.selectExpr(
            "*", f"{_nearest(centroids, weights)} as _nearest"
        )
        clusters = sorted(
            assigned_df.groupBy("_nearest.id")
            .agg(
                F.expr(f"{centroid_expr} as centre"),
                F.expr(f"count_if(_nearest.id != {prev_assignment or -1}) as moved"),
                F.expr(
                    f"if(min({point_expr}) = max({point_expr}), null, max(struct(_nearest.distance, {point_expr}))) as outlier"
                ),
            )
            .collect()
        )
        if (
            prev_assignment
            and sum(cluster.moved for cluster in clusters) <= tolerance * row_count
        ):
            return points_df.selectExpr(*df.columns, f"{prev_assignment} as cluster_id")
        outliers = [cluster.outlier for cluster in clusters if cluster.outlier]
        can_split = len(clusters) < k and bool(outliers)
        has_all_clusters = len(clusters) == len(centroids) and not can_split
        prev_assignment = (
            f"{_nearest(centroids, weights)}.id" if has_all_clusters else None
        )
        centroids = [tuple(cluster.centre) for cluster in clusters] + (
            [tuple(max(outliers)[1])] if can_split else []
        )
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _nearest(centroids: Sequence[Point], weights: Mapping[str, float]) -> str:
    """Build a SQL expression for the squared ``distance`` to a row's nearest centroid and that centroid's ``id``."""
    literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    distance_expr = " + ".join(
        f"{weight!r}D * pow({name} - centre[{axis}], 2)"
        for axis, (name, weight) in enumerate(weights.items())
    )
    return f"array_min(transform(array({literals}), (centre, id) -> struct({distance_expr} as distance, id as id)))"

"""Per-group k-means clustering, with all groups processed in the same Spark jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.sql import let
from speakerlake.functions.vectors import squared_distance_sql
from speakerlake.operators.examples import SEED
from speakerlake.operators.joins import broadcast_if_small
from speakerlake.scratch import checkpoint_and_observe

# Vectors within this squared distance differ only by rounding error and never trigger a cluster split.
_ZERO_DISTANCE_EPSILON = 1e-18


def cluster_vectors(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    k: int = 8,
    tolerance: float = 0.02,
    max_passes: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Replace `vector` with `cluster_no` and the `distance` to that cluster's centroid.

    Each group starts as one cluster, and each pass over the data doubles its cluster count until it
    reaches `k` or the number of distinct vectors. Lloyd's algorithm runs until, in every group, the
    fraction of rows closer to another cluster's centroid is at most `tolerance`. Raises
    `ArithmeticError` if it does not converge within `max_passes`.
    """
    df, metrics = checkpoint_and_observe(df, size="coalesce(max(size(vector)), 1)")
    mean_vector = F.expr(
        f"array({', '.join(f'avg(vector[{i}])' for i in range(metrics['size']))})"
    )
    centers_df = broadcast_if_small(
        df.groupBy(group_col).agg(F.array(mean_vector).alias("centers"))
    )
    for iteration in range(max_passes):
        assigned_df = df.join(centers_df, group_col).withColumn(
            "cluster_no", F.expr(_nearest_center_expr("centers"))
        )
        row_hash = F.xxhash64(F.lit(seed), F.lit(iteration), *key_cols)
        centroids_df = broadcast_if_small(
            _update_centroids(assigned_df, group_col, k, mean_vector, row_hash)
        )
        clustered_df = assigned_df.drop("centers").join(centroids_df, group_col)
        exceeds_tolerance = f"avg(int(centers[{_nearest_center_expr('centers')}] != means[cluster_no])) > {tolerance}"
        not_converged = F.expr(
            f"{exceeds_tolerance} OR max(size(centers) - size(means)) > 0 AS unsettled"
        )
        if (
            clustered_df.groupBy(group_col)
            .agg(not_converged)
            .where("unsettled")
            .isEmpty()
        ):
            break
        centers_df = centroids_df.drop("means")
    else:
        raise ArithmeticError(f"The clusters did not settle in {max_passes} passes.")
    distance_expr = (
        f"sqrt({squared_distance_sql('vector', 'means[cluster_no]')}) AS distance"
    )
    return clustered_df.selectExpr(
        *df.drop("vector").columns, "cluster_no", distance_expr
    )


def _nearest_center_expr(centers_col: str) -> str:
    distances_expr = f"transform({centers_col}, center -> {squared_distance_sql('vector', 'center')})"
    return let("int(array_position(gaps, array_min(gaps))) - 1", gaps=distances_expr)


def _update_centroids(
    assigned_df: DataFrame,
    group_col: str,
    k: int,
    mean_vector: Column,
    row_hash: Column,
) -> DataFrame:
    """Return each group's `means` by cluster number and its `centers` for the next pass.

    While a group has fewer than `k` clusters, each cluster with distinct vectors contributes an
    extra center: a member sampled using `row_hash` with probability proportional to its squared
    distance, as in k-means++ (Arthur and Vassilvitskii, 2007).
    """
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / (1 << 52)
    sampling_key = F.expr(
        squared_distance_sql("vector", "centers[cluster_no]")
    ) / -F.log(uniform)
    has_distinct_vectors = F.expr(
        f"{squared_distance_sql('min(vector)', 'max(vector)')} > {_ZERO_DISTANCE_EPSILON}"
    )
    clusters_df = assigned_df.groupBy(group_col, "cluster_no").agg(
        mean_vector.alias("mean"),
        F.when(has_distinct_vectors, F.max(F.struct(sampling_key, "vector"))).alias(
            "drawn"
        ),
    )
    per_group_df = clusters_df.groupBy(group_col).agg(
        F.expr("sort_array(collect_list(struct(cluster_no, mean))) AS entries"),
        F.expr("sort_array(collect_list(drawn), false) AS spares"),
    )
    return per_group_df.selectExpr(
        group_col,
        "map_from_entries(entries) AS means",
        f"slice(concat(entries.mean, spares.vector), 1, {k:d}) AS centers",
    )

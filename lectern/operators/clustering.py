"""Cluster quality measures over array feature columns, fully distributed.

For squared Euclidean distance the mean distance from a point x to the
members of a cluster C has a closed form,

    mean_y d(x, y) = |x|^2 - 2 x . mu_C + mean_y |y|^2,

so only per-cluster statistics (size, mean vector, mean squared norm) are
needed.  Those statistics are one row per cluster; they are gathered into a
single array with a scalar subquery and every point scores itself against all
clusters with built-in higher-order functions.  No pairs of points are ever
formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def cluster_statistics(points: DataFrame, features: str, cluster: str) -> DataFrame:
    """(cluster, n, mu, q): size, mean vector and mean squared norm per cluster."""
    exploded = points.select(F.col(cluster).alias("cluster"),
                             F.posexplode(features).alias("i", "v"))
    per_dim = exploded.groupBy("cluster", "i").agg(F.avg("v").alias("m"))
    mu = per_dim.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "m"))), lambda s: s["m"])
        .alias("mu"))
    sizes = points.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_dot(F.col(features), F.col(features))).alias("q"))
    return sizes.join(mu, "cluster")


def silhouette_squared_euclidean(points: DataFrame, features: str, cluster: str) -> DataFrame:
    """(points, silhouette): mean silhouette with squared Euclidean distance.

    For x in cluster A: a = mean distance to all of A (x included), b = the
    smallest mean distance to another cluster, s = (b - a) / max(a, b), and
    s = 0 when A has one point.  NULL when fewer than two clusters exist.
    """
    stats = cluster_statistics(points, features, cluster)
    table = stats.agg(F.collect_list(F.struct("cluster", "n", "mu", "q")).alias("t"),
                      F.count(F.lit(1)).alias("k"))
    all_stats = table.select("t").scalar()
    k = table.select("k").scalar()
    staged = points.select(F.col(cluster).alias("own"), F.col(features).alias("x"),
                           all_stats.alias("stats"))
    x = F.col("x")
    norm = _dot(x, x)
    dists = F.transform(F.col("stats"), lambda s: F.struct(
        s["cluster"].alias("c"), s["n"].alias("n"),
        (norm - F.lit(2.0) * _dot(x, s["mu"]) + s["q"]).alias("d")))
    scored = staged.select("own", dists.alias("ds"))
    mine = F.filter(F.col("ds"), lambda e: e["c"] == F.col("own"))[0]
    others = F.filter(F.col("ds"), lambda e: e["c"] != F.col("own"))
    a = mine["d"]
    b = F.array_min(F.transform(others, lambda e: e["d"]))
    s = F.when(mine["n"] <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    result = scored.agg(F.count(F.lit(1)).alias("points"), F.avg(s).alias("silhouette"))
    return result.select("points", F.when(k >= 2, F.col("silhouette")).alias("silhouette"))


def cluster_sse(points: DataFrame, features: str, cluster: str) -> DataFrame:
    """(cluster, members, sse): squared distances of members to their centre.

    Centres come from one aggregation; the centre table (one row per
    cluster) is joined back to the points for the second pass.
    """
    stats = cluster_statistics(points, features, cluster).select("cluster", "mu")
    joined = points.select(F.col(cluster).alias("cluster"), F.col(features).alias("x")).join(
        stats, "cluster")
    diff = F.zip_with(F.col("x"), F.col("mu"), lambda a, b: (a - b) * (a - b))
    dist = F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)
    return joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"),
                                         F.sum(dist).alias("sse"))

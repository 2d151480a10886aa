"""Gym competitors: a repetitions regression and a k-means segmentation.

Competitors with any missing field are set aside.  Gender is indexed by
frequency and one-hot encoded (last category dropped).  The regression is an
unpenalised least-squares fit; the segmentation runs k-means for k = 2..8 on
unscaled features over one cached feature set, and scores each assignment
with the mean silhouette under squared Euclidean distance.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.clustering import cluster_sse, silhouette_squared_euclidean
from lectern.operators.modeling import SEED, fitted_stage
from lectern.sources.tables import read_table

REQUIRED = ["gender", "age", "height", "weight", "no_of_reps"]
SWEEP_KS = list(range(2, 9))


# ---------------------------------------------------------------- DataFrame layer

def kept_competitors(gym: DataFrame) -> DataFrame:
    """Competitors with every modelled field present."""
    return gym.dropna(subset=REQUIRED)


def gender_encoding(kept: DataFrame) -> tuple[list, list[str]]:
    """Stages that encode gender, and the columns they give: one indicator fewer
    than there are genders, so none for a single one."""
    index = StringIndexer(inputCol="gender", outputCol="gender_idx",
                          stringOrderType="frequencyDesc", handleInvalid="error")
    if kept.select("gender").distinct().limit(2).count() < 2:
        return [index], []
    return [index, OneHotEncoder(inputCols=["gender_idx"], outputCols=["gender_vec"],
                                 dropLast=True)], ["gender_vec"]


def regression_pipeline(kept: DataFrame) -> Pipeline:
    """Gender encoding, then [age, height, weight, gender indicators...]."""
    stages, gender = gender_encoding(kept)
    return Pipeline(stages=stages + [
        VectorAssembler(inputCols=["age", "height", "weight", *gender], outputCol="features")])


def clustering_pipeline(kept: DataFrame) -> Pipeline:
    """Gender encoding, then [gender indicators..., age, height, weight, reps]."""
    stages, gender = gender_encoding(kept)
    return Pipeline(stages=stages + [
        VectorAssembler(inputCols=[*gender, "age", "height", "weight", "no_of_reps"],
                        outputCol="features")])


def feature_vectors_of(gym: DataFrame) -> DataFrame:
    """(competitor_id, label, features) with features as an array of doubles."""
    kept = kept_competitors(gym)
    encoded = regression_pipeline(kept).fit(kept).transform(kept)
    return encoded.select("competitor_id", F.col("no_of_reps").cast("double").alias("label"),
                          vector_to_array("features").alias("features"))


@dataclass
class RepsFit:
    model: PipelineModel
    coefficients: DataFrame
    predictions: DataFrame


def fit_reps_regression(gym: DataFrame) -> RepsFit:
    """Ordinary least squares of repetitions with an intercept, no penalty."""
    spark = gym.sparkSession
    kept = kept_competitors(gym).withColumn("label", F.col("no_of_reps").cast("double"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                          elasticNetParam=0.0, solver="normal", fitIntercept=True)
    model = Pipeline(stages=regression_pipeline(kept).getStages() + [lr]).fit(kept)
    lrm = fitted_stage(model, LinearRegressionModel)
    genders = list(fitted_stage(model, StringIndexerModel).labels)[:-1]
    names = ["age", "height", "weight"] + [f"gender={g}" for g in genders]
    rows = [("intercept", float(lrm.intercept))] + [
        (n, float(v)) for n, v in zip(names, lrm.coefficients.toArray())]
    coef = spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")
    preds = model.transform(kept).select("competitor_id", "label", "prediction")
    return RepsFit(model, coef, preds)


def clustering_points_of(gym: DataFrame) -> DataFrame:
    """(competitor_id, gender, vec, features): clustering inputs, unscaled."""
    kept = kept_competitors(gym)
    encoded = clustering_pipeline(kept).fit(kept).transform(kept)
    return encoded.select("competitor_id", "gender", "age", "height", "weight", "no_of_reps",
                          F.col("features").alias("vec"),
                          vector_to_array("features").alias("features"))


def kmeans_assign(points: DataFrame, k: int, seed: int = SEED):
    """Fit k-means on ``points`` (vector column ``vec``) and assign every point.

    Returns the fitted model and the points with their ``cluster``.
    """
    model = KMeans(k=k, seed=seed, featuresCol="vec", predictionCol="cluster").fit(points)
    return model, model.transform(points)


def _fit_and_score(points: DataFrame, k: int, seed: int) -> list[tuple]:
    _, assigned = kmeans_assign(points, k, seed)
    assigned = assigned.select("features", "cluster")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("members")).collect()
    sil = silhouette_squared_euclidean(assigned, "features", "cluster").first().silhouette
    return [(k, int(r.cluster), int(r.members), sil) for r in sizes]


def kmeans_sweep_of(gym: DataFrame, ks=SWEEP_KS, seed: int = SEED,
                    parallelism: int | None = None) -> DataFrame:
    """(k, cluster, members, silhouette) for each k, one cached feature set.

    The fits are independent, so up to ``parallelism`` of them (default:
    all) are submitted at once; each is itself a distributed MLlib job over
    the cached points.  The result is a handful of rows per k.
    """
    ks = list(ks)
    points = clustering_points_of(gym).select("vec", "features").persist()
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism or len(ks))) as pool:
            results = list(pool.map(lambda k: _fit_and_score(points, k, seed), ks))
    finally:
        points.unpersist()
    parts = [row for rows in results for row in rows]
    return gym.sparkSession.createDataFrame(
        parts, "k INT, cluster INT, members BIGINT, silhouette DOUBLE")


def gender_silhouette_of(gym: DataFrame) -> DataFrame:
    """(points, silhouette) with clusters given by the exact gender value."""
    return silhouette_squared_euclidean(clustering_points_of(gym), "features", "gender")


def cluster_profile_of(gym: DataFrame, cluster: str = "gender") -> DataFrame:
    """Size and mean age, height, weight and repetitions of each cluster."""
    pts = kept_competitors(gym)
    return pts.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("members"), F.avg("age").alias("mean_age"),
        F.avg("height").alias("mean_height"), F.avg("weight").alias("mean_weight"),
        F.avg("no_of_reps").alias("mean_reps"))


def cluster_sse_of(gym: DataFrame) -> DataFrame:
    """(cluster, members, sse) with clusters given by gender."""
    return cluster_sse(clustering_points_of(gym), "features", "gender")


# ---------------------------------------------------------------- table layer

def _gym(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gym_competitors")


def gym_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors and labels of the kept competitors."""
    return feature_vectors_of(_gym(spark, data_dir))


def reps_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the repetitions regression."""
    return fit_reps_regression(_gym(spark, data_dir)).coefficients


def reps_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept competitor scored by the repetitions regression."""
    return fit_reps_regression(_gym(spark, data_dir)).predictions


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sizes and silhouette for k = 2..8."""
    return kmeans_sweep_of(_gym(spark, data_dir))


def gym_gender_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the gender grouping."""
    return gender_silhouette_of(_gym(spark, data_dir))


def gym_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and centre of each gender cluster."""
    return cluster_profile_of(_gym(spark, data_dir))


def gym_cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared distances of the gender grouping."""
    return cluster_sse_of(_gym(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

GYM_CLUSTER_PROFILE_SQL = """
SELECT gender AS cluster, count(*)::BIGINT AS members, avg(age) AS mean_age,
       avg(height) AS mean_height, avg(weight) AS mean_weight, avg(no_of_reps) AS mean_reps
FROM gym_competitors
WHERE gender IS NOT NULL AND age IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
  AND no_of_reps IS NOT NULL
GROUP BY gender
"""

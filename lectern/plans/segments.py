"""Viewers in segments, by how much, how widely and how recently they watch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.operators.modeling import SEED
from lectern.session import fresh_folder
from lectern.sources.tables import read_table

SEGMENTS = 5
SEEDS = 3  # fits with different starts, of which the closest is kept
MEASURES = ("views", "chapters", "active_days", "days_since_last")


@dataclass
class Segmentation:
    """The fitted model, and the size and mean measures of each segment."""

    model: PipelineModel
    profile: DataFrame

    def save(self, path: str) -> None:
        """Save the model, which puts later viewers into the same segments."""
        self.model.save(path)


def viewer_measures_of(views: DataFrame) -> DataFrame:
    """(user_id, views, chapters, active_days, days_since_last) of every viewer with a dated view.

    Repeat views are collapsed by viewer and day, and by viewer and chapter, so that an
    account with very many views costs no more than one row for each of these.  Counting both
    in one aggregation would copy every row for each count, and hold the copies in memory.
    """
    dated = views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull())
    daily = dated.groupBy("user_id", utc_date("viewed_at").alias("day")).agg(F.count("*").alias("n"))
    times = daily.groupBy("user_id").agg(
        F.sum("n").alias("views"), F.count("*").alias("active_days"), F.max("day").alias("last_day"))
    seen = dated.select("user_id", "chapter_id").distinct().groupBy("user_id").agg(
        F.count("chapter_id").alias("chapters"))
    latest = dated.select(F.max(utc_date("viewed_at"))).scalar()
    return times.join(seen, "user_id").select("user_id", "views", "chapters", "active_days",
                                              F.datediff(latest, "last_day").alias("days_since_last"))


def _logs(measures: DataFrame) -> DataFrame:
    return measures.withColumns({f"log_{name}": F.log1p(name) for name in MEASURES})


def in_segments(measures: DataFrame, model: PipelineModel) -> DataFrame:
    """``measures`` with each viewer's ``segment``."""
    return model.transform(_logs(measures)).select("user_id", *MEASURES, "segment")


def fit_segments(measures: DataFrame, k: int = SEGMENTS) -> Segmentation:
    """Group viewers by the logarithms of their measures, each scaled to the same spread."""
    rows = _logs(measures).persist()
    try:
        prepared = Pipeline(stages=[
            VectorAssembler(inputCols=[f"log_{name}" for name in MEASURES], outputCol="logs"),
            StandardScaler(inputCol="logs", outputCol="point", withMean=True)]).fit(rows)
        points = prepared.transform(rows)
        fits = [KMeans(k=k, featuresCol="point", predictionCol="segment", maxIter=100, tol=1e-6,
                       seed=SEED + n).fit(points) for n in range(SEEDS)]
        best = min(fits, key=lambda fit: fit.summary.trainingCost)
    finally:
        rows.unpersist()
    model = PipelineModel([*prepared.stages, best])
    profile = in_segments(measures, model).groupBy("segment").agg(
        F.count("*").alias("viewers"), *[F.avg(name).alias(f"mean_{name}") for name in MEASURES])
    return Segmentation(model, profile)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer's measures and segment, given by the saved model."""
    measures = viewer_measures_of(read_table(spark, data_dir, "chapter_views"))
    folder = fresh_folder(spark, "viewer_segments")
    fit_segments(measures).save(folder)
    return in_segments(measures, PipelineModel.load(folder))

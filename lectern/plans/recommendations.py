"""Course recommendations from completion ratings.

Ratings are each viewer's completion of each course in percent (built from
chapter views by :mod:`lectern.plans.engagement`).  An explicit-feedback ALS
model (rank 10, 10 iterations, regularisation 0.1, fixed seed) factorises the
viewer x course matrix; a viewer's score for a course is the dot product of
their factors.  ALS and its blocked top-n search run distributed in MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.hashing import md5_bucket
from lectern.operators.ordering import dense_index, with_group_position
from lectern.plans.engagement import course_ratings_of
from lectern.session import checkpoint_root
from lectern.sources.tables import read_table

RANK = 10
ITERATIONS = 10
REGULARISATION = 0.1
TOP_N = 5
SAMPLE_USERS = 5
HOLDOUT_FROM_BUCKET = 90
SEED = 42


def als(seed: int = SEED) -> ALS:
    """The recommender's estimator; ids must fit in 32-bit integers."""
    return ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, implicitPrefs=False,
               userCol="user_id", itemCol="course_id", ratingCol="proportion_watched",
               coldStartStrategy="drop", seed=seed)


def fit_recommender(ratings: DataFrame, seed: int = SEED) -> ALSModel:
    """Fit ALS on all ratings (ids must fit in 32 bits; see :func:`with_int_users`).

    Lineage of the iterations is cut at the session's checkpoint folder
    (``spark.checkpoint.dir``) when one is set, as ALS does by default.
    """
    return als(seed).fit(ratings)


def with_int_users(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings with user ids that fit ALS, and the (user_id, als_user) map used.

    Every id is replaced by its place among all ids, computed without
    gathering users in one task.
    """
    ids = dense_index(ratings, "user_id", "als_user")
    others = [c for c in ratings.columns if c != "user_id"]
    mapped = ratings.join(ids, "user_id").select(
        F.col("als_user").cast("int").alias("user_id"), *others)
    return mapped, ids


def _restore_users(df: DataFrame, ids: DataFrame) -> DataFrame:
    back = ids.select(F.col("user_id").alias("_original"), F.col("als_user").cast("int")
                      .alias("user_id"))
    return df.join(back, "user_id").drop("user_id").withColumnRenamed("_original", "user_id")


def _ranked(recs: DataFrame, model: ALSModel, n: int) -> DataFrame:
    """The ``n`` best courses of each user by score, ties by course_id.

    MLlib cuts its arrays to ``n`` before ties are broken.  Courses with equal
    factors tie for every user, so each one listed stands for all its equals,
    of which the ``n`` smallest ids can matter.
    """
    equals = model.itemFactors.groupBy("features").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    alike = equals.select(F.explode("ids").alias("listed"), F.slice("ids", 1, n).alias("ids"))
    flat = (recs.select("user_id", F.explode("recommendations").alias("r"))
            .join(alike, F.col("r.course_id") == F.col("listed"))
            .select(F.col("user_id").cast("bigint").alias("user_id"),
                    F.explode("ids").alias("course_id"),
                    F.col("r.rating").cast("double").alias("score"))
            .groupBy("user_id", "course_id").agg(F.max("score").alias("score")))
    ranked = with_group_position(flat, ["user_id"],
                                 [F.col("score").desc(), F.col("course_id").asc()], "rank")
    return ranked.where(F.col("rank") <= n).select("user_id", F.col("rank").cast("int"),
                                                   "course_id", "score")


def recommendations_of(model: ALSModel, n: int = TOP_N) -> DataFrame:
    """(user_id, rank, course_id, score): the n best courses of every user."""
    return _ranked(model.recommendForAllUsers(n), model, n)


def recommend_with_history_of(ratings: DataFrame, model: ALSModel, n: int = TOP_N,
                              users: int = SAMPLE_USERS) -> DataFrame:
    """Recommendations beside watched courses for the ``users`` smallest ids."""
    chosen = ratings.select("user_id").distinct().orderBy("user_id").limit(users)
    recs = _ranked(model.recommendForUserSubset(chosen, n), model, n).select(
        "user_id", F.lit("recommended").alias("kind"), "rank", "course_id", "score")
    # ``chosen`` holds at most ``users`` rows (a limit), so broadcasting it is bounded
    watched = ratings.join(F.broadcast(chosen), "user_id", "left_semi").select(
        "user_id", F.lit("watched").alias("kind"), F.lit(None).cast("int").alias("rank"),
        "course_id", F.col("proportion_watched").alias("score"))
    return recs.unionByName(watched)


@dataclass
class HoldoutError:
    model: ALSModel
    result: DataFrame


def holdout_error_of(ratings: DataFrame, seed: int = SEED) -> HoldoutError:
    """Fit on ratings outside a hashed 10% holdout; RMSE on the holdout.

    Holdout ratings whose viewer or course is absent from training are
    dropped (cold start).
    """
    key = F.concat_ws(":", F.col("user_id").cast("string"), F.col("course_id").cast("string"))
    parted, _ = with_int_users(ratings.withColumn("holdout",
                                                  md5_bucket(key) >= HOLDOUT_FROM_BUCKET))
    train = parted.where(~F.col("holdout")).drop("holdout")
    holdout = parted.where(F.col("holdout")).drop("holdout")
    model = als(seed).fit(train)
    scored = model.transform(holdout)
    err = F.col("prediction").cast("double") - F.col("proportion_watched")
    result = scored.agg(F.count(F.lit(1)).alias("scored"),
                        F.sqrt(F.avg(err * err)).alias("rmse"))
    return HoldoutError(model, result)


# ---------------------------------------------------------------- table layer

def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    views = read_table(spark, data_dir, "chapter_views")
    chapters = read_table(spark, data_dir, "chapters")
    return course_ratings_of(views, chapters)


def recommend_for_all(ratings: DataFrame, n: int = TOP_N, seed: int = SEED) -> DataFrame:
    """(user_id, rank, course_id, score) for every rated user, any user-id range."""
    usable, ids = with_int_users(ratings)
    recs = recommendations_of(fit_recommender(usable, seed), n)
    return _restore_users(recs.withColumn("user_id", F.col("user_id").cast("int")), ids) \
        .select("user_id", "rank", "course_id", "score")


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five recommended courses for every rated viewer."""
    ratings = _ratings(spark, data_dir).persist()
    try:
        return recommend_for_all(ratings)
    finally:
        ratings.unpersist()


def history_for_smallest_users(ratings: DataFrame, n: int = TOP_N, users: int = SAMPLE_USERS,
                               seed: int = SEED) -> DataFrame:
    """Recommendations beside watched courses for the smallest user ids, any id range.

    The dense id map preserves order, so the smallest mapped ids are the
    smallest original ids.
    """
    usable, ids = with_int_users(ratings)
    out = recommend_with_history_of(usable, fit_recommender(usable, seed), n, users)
    out = out.withColumn("user_id", F.col("user_id").cast("int"))
    return _restore_users(out, ids).select("user_id", "kind", "rank", "course_id", "score")


def recommend_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations and watched courses for five viewers."""
    checkpoint_root(spark)
    ratings = _ratings(spark, data_dir).persist()
    try:
        # a few rows: materialised so reading them later does not rebuild the ratings
        return history_for_smallest_users(ratings).checkpoint(eager=True)
    finally:
        ratings.unpersist()


def recommendation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommender RMSE on hashed holdout ratings."""
    checkpoint_root(spark)
    ratings = _ratings(spark, data_dir).persist()
    try:
        # a few rows: materialised so reading them later does not rebuild the ratings
        return holdout_error_of(ratings).result.checkpoint(eager=True)
    finally:
        ratings.unpersist()

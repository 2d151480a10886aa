"""Subscribers: next-month viewing forecast and an inactivity classifier.

Snapshots of active (uncancelled) subscribers are zero-filled and encoded:
first_sub, age, all_time_views and last_month_views as numbers, then
payment_method_type, country and rebill_period_in_months as one-hot
categories, NULL kept as a category of its own.  Holdout rows are chosen by
hashing the subscriber id.  Both models are tuned over the same 6 x 3
elastic-net grid on a 90/10 validation split of the training rows and refitted
on all training rows.  A fixed rule ("no views last month means no views next
month") exercises the classifier evaluation on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.hashing import split_part
from lectern.functions.rules import inactive_label
from lectern.operators.modeling import (SEED, accuracy, binary_metrics, coefficient_terms,
                                        confusion_counts, feature_names, feature_pipeline,
                                        fitted_stage, label_rates, learned_coefficients,
                                        name_null_categories, regression_metrics)
from lectern.session import fresh_folder
from lectern.sources.tables import read_table

ZERO_FILLED = ["first_sub", "all_time_views", "last_month_views", "next_month_views"]
NUMERIC_FEATURES = ["first_sub", "age", "all_time_views", "last_month_views"]
CATEGORICAL_FEATURES = ["payment_method_type", "country", "rebill_period_in_months"]
REG_PARAMS = [0.01, 0.1, 0.3, 0.5, 0.7, 1.0]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
BREAKDOWN = ("country", "payment_method_type", "rebill_period_in_months")
TRAIN_BUCKETS = 90
VALIDATION_TRAIN_RATIO = 0.9


# ---------------------------------------------------------------- DataFrame layer

def features_of(subscribers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Active subscribers, view counts zero-filled, next-month views as label, then ``keep``."""
    active = subscribers.where(F.col("is_cancelled") == F.lit(False))
    filled = {c: F.coalesce(F.col(c), F.lit(0)) for c in ZERO_FILLED}
    return active.select("subscriber_id", "payment_method_type", "country",
                         "rebill_period_in_months", filled["first_sub"].alias("first_sub"),
                         "age", filled["all_time_views"].alias("all_time_views"),
                         filled["last_month_views"].alias("last_month_views"),
                         filled["next_month_views"].alias("label"), *keep)


def category_index_of(features: DataFrame, cols=CATEGORICAL_FEATURES) -> DataFrame:
    """(column_name, value, frequency, idx) as a frequency-ordered indexer learns it.

    The values of all columns are unpivoted into one long table, counted
    map-side, and ranked inside each column (a handful of values each).
    """
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def one_hot_of(features: DataFrame, cols=CATEGORICAL_FEATURES) -> DataFrame:
    """(subscriber_id, column_name, idx, indicators): drop-last one-hot arrays."""
    index = category_index_of(features, cols)
    lookup = index.select("column_name", "value", "idx",
                          F.count(F.lit(1)).over(Window.partitionBy("column_name")).alias("n"))
    long = features.select("subscriber_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("subscriber_id", "kv.*") \
        .where(F.col("value").isNotNull())
    joined = long.join(lookup, ["column_name", "value"])
    indicators = F.transform(F.sequence(F.lit(0), F.col("n") - 2),
                             lambda i: F.when(i == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    indicators = F.when(F.col("n") > 1, indicators).otherwise(F.array().cast("array<double>"))
    return joined.select("subscriber_id", "column_name", "idx", indicators.alias("indicators"))


def activity_labels_of(features: DataFrame) -> DataFrame:
    """(subscriber_id, next_month_views, inactive)."""
    return features.select("subscriber_id", F.col("label").alias("next_month_views"),
                           inactive_label("label").alias("inactive"))


def inactivity_breakdown_of(subscribers: DataFrame) -> DataFrame:
    """Active and soon inactive subscribers by date and category, with all subtotals.

    ``grouped_by`` names the columns that a row distinguishes, which tells a
    subtotal from the rows of subscribers whose country is not known.
    """
    active = subscribers.where(F.col("is_cancelled") == F.lit(False)).dropDuplicates(
        ["observation_date", "subscriber_id"])
    levels = [["observation_date", *level] for n in range(len(BREAKDOWN) + 1)
              for level in combinations(BREAKDOWN, n)]
    named = F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in BREAKDOWN])
    totals = active.groupingSets(levels, "observation_date", *BREAKDOWN).agg(
        named.alias("grouped_by"), F.count("*").alias("subscribers"),
        F.sum(inactive_label("next_month_views")).cast("bigint").alias("inactive"))
    return totals.select("observation_date", "grouped_by", *BREAKDOWN, "subscribers", "inactive",
                         (F.col("inactive") / F.col("subscribers")).alias("inactive_share"))


def rule_predictions_of(features: DataFrame) -> DataFrame:
    """The fixed rule: predict inactive (1) when last month's views are 0."""
    return features.select(
        inactive_label("label").alias("label"),
        F.when(F.col("last_month_views") == 0, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def with_part(features: DataFrame) -> DataFrame:
    """Add part: 'holdout' for md5 bucket of the id at or above 90, else 'train'."""
    return features.withColumn("part", split_part("subscriber_id", TRAIN_BUCKETS))


def encoding_pipeline() -> Pipeline:
    return feature_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES)


@dataclass
class TunedFit:
    """A tuned model with its chosen parameters, coefficients and metrics."""

    model: PipelineModel
    reg_param: float
    elastic_net_param: float
    coefficients: DataFrame
    metrics: DataFrame
    confusion: DataFrame | None = None

    def save(self, path: str) -> None:
        self.model.save(path)


def _tune(estimator, evaluator, features: DataFrame, reg_params, elastic_net_params, seed: int,
          parallelism: int):
    spark = features.sparkSession
    parts = with_part(name_null_categories(features, CATEGORICAL_FEATURES)).persist()
    grid = (ParamGridBuilder().addGrid(estimator.regParam, list(reg_params))
            .addGrid(estimator.elasticNetParam, list(elastic_net_params)).build())
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=VALIDATION_TRAIN_RATIO, seed=seed,
                               parallelism=parallelism)
    try:
        model = Pipeline(stages=encoding_pipeline().getStages() + [tvs]) \
            .fit(parts.where(F.col("part") == "train"))
    finally:
        parts.unpersist()
    chosen = fitted_stage(model, TrainValidationSplitModel).bestModel
    coefs = chosen.coefficients.toArray()
    names = coefficient_terms(feature_names(model.transform(parts.limit(1))), CATEGORICAL_FEATURES)
    rows = ([("reg_param", float(chosen.getRegParam())),
             ("elastic_net_param", float(chosen.getElasticNetParam())),
             ("intercept", float(chosen.intercept))]
            + [(name, float(v)) for name, v in zip(names, coefs)])
    coef_df = spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")
    return model, chosen, coef_df, model.transform(parts)


def fit_views_forecast(features: DataFrame, reg_params=REG_PARAMS,
                       elastic_net_params=ELASTIC_NET_PARAMS, seed: int = SEED,
                       parallelism: int = 9) -> TunedFit:
    """Tuned linear regression of next month's views."""
    lr = LinearRegression(featuresCol="features", labelCol="label")
    model, chosen, coef_df, scored = _tune(lr, RegressionEvaluator(metricName="r2"), features,
                                           reg_params, elastic_net_params, seed, parallelism)
    metrics = regression_metrics(scored, by=["part"])
    return TunedFit(model, float(chosen.getRegParam()), float(chosen.getElasticNetParam()),
                    coef_df, metrics)


def fit_inactivity_model(features: DataFrame, reg_params=REG_PARAMS,
                         elastic_net_params=ELASTIC_NET_PARAMS, seed: int = SEED,
                         parallelism: int = 9) -> TunedFit:
    """Tuned logistic classifier of inactivity next month, chosen by accuracy."""
    labelled = features.withColumn("label", inactive_label("label").cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial")
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    model, chosen, coef_df, scored = _tune(lr, evaluator, labelled, reg_params,
                                           elastic_net_params, seed, parallelism)
    metrics = binary_metrics(scored, by=["part"])
    confusion = confusion_counts(scored, by=["part"])
    return TunedFit(model, float(chosen.getRegParam()), float(chosen.getElasticNetParam()),
                    coef_df, metrics, confusion)


def score_inactivity(features: DataFrame, model: PipelineModel) -> DataFrame:
    """(subscriber_id, observation_date, probability, prediction) by a fitted classifier.

    ``features`` also holds ``observation_date``; copies of a snapshot give one row.
    """
    known = name_null_categories(features, CATEGORICAL_FEATURES).drop("label").dropDuplicates(
        ["subscriber_id", "observation_date"])
    chance = vector_to_array("probability")[1]
    return model.transform(known).select("subscriber_id", "observation_date",
                                         chance.alias("probability"),
                                         (chance > 0.5).cast("int").alias("prediction"))


# ---------------------------------------------------------------- table layer

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(read_table(spark, data_dir, "subscribers"))


def subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriber snapshots prepared for modelling."""
    return _features(spark, data_dir)


def subscriber_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of each categorical subscriber column."""
    return category_index_of(_features(spark, data_dir))


def subscriber_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-last one-hot indicators of each subscriber's categories."""
    return one_hot_of(_features(spark, data_dir))


def subscriber_activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive label of each active subscriber."""
    return activity_labels_of(_features(spark, data_dir))


def inactivity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where subscribers stop watching: by country, payment method and billing period, with subtotals."""
    return inactivity_breakdown_of(read_table(spark, data_dir, "subscribers"))


def views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the tuned next-month views forecast per part."""
    return fit_views_forecast(_features(spark, data_dir)).metrics


def inactivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the tuned inactivity classifier per part."""
    return fit_inactivity_model(_features(spark, data_dir)).metrics


def inactivity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active subscriber's chance of watching nothing next month, by the saved model."""
    features = features_of(read_table(spark, data_dir, "subscribers"), keep=("observation_date",))
    path = fresh_folder(spark, "inactivity_model")
    fit_inactivity_model(features).save(path)
    return score_inactivity(features, PipelineModel.load(path))


def views_forecast_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen parameters, intercept and coefficients of the views forecast."""
    return learned_coefficients(fit_views_forecast(_features(spark, data_dir)))


def inactivity_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen parameters, intercept and coefficients of the inactivity classifier."""
    return learned_coefficients(fit_inactivity_model(_features(spark, data_dir)))


def inactivity_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout subscribers by what they did and what the classifier predicted."""
    confusion = fit_inactivity_model(_features(spark, data_dir)).confusion
    return confusion.where("part = 'holdout'").drop("part")


def inactivity_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed inactivity rule."""
    return confusion_counts(rule_predictions_of(_features(spark, data_dir)))


def inactivity_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class rates of the fixed inactivity rule."""
    return label_rates(rule_predictions_of(_features(spark, data_dir)))


def inactivity_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the fixed inactivity rule."""
    return accuracy(rule_predictions_of(_features(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

_FEATURES_SQL = """
SELECT subscriber_id, payment_method_type, country, rebill_period_in_months,
       coalesce(first_sub, 0) AS first_sub, age,
       coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS label
FROM subscribers WHERE is_cancelled = false
"""

SUBSCRIBER_FEATURES_SQL = _FEATURES_SQL

SUBSCRIBER_CATEGORY_INDEX_SQL = f"""
WITH f AS ({_FEATURES_SQL}),
long AS (
  SELECT 'payment_method_type' AS column_name, payment_method_type AS value FROM f
  UNION ALL SELECT 'country', country FROM f
  UNION ALL SELECT 'rebill_period_in_months', rebill_period_in_months::VARCHAR FROM f),
c AS (SELECT column_name, value, count(*)::BIGINT AS frequency FROM long
      WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1)::INTEGER
         AS idx
FROM c
"""

SUBSCRIBER_ACTIVITY_LABELS_SQL = f"""
SELECT subscriber_id, label AS next_month_views, CASE WHEN label > 0 THEN 0 ELSE 1 END AS inactive
FROM ({_FEATURES_SQL})
"""

_RULE_SQL = f"""
SELECT CASE WHEN label > 0 THEN 0 ELSE 1 END AS label,
       CASE WHEN last_month_views = 0 THEN 1 ELSE 0 END AS prediction
FROM ({_FEATURES_SQL})
"""

INACTIVITY_RULE_CONFUSION_SQL = f"""
SELECT label, prediction, count(*)::BIGINT AS n FROM ({_RULE_SQL}) GROUP BY label, prediction
"""

INACTIVITY_RULE_RATES_SQL = f"""
WITH r AS ({_RULE_SQL}), labels AS (SELECT DISTINCT label AS c FROM r)
SELECT c AS label,
       CASE WHEN sum((label = c)::INT) = 0 THEN NULL
            ELSE sum((label = c AND prediction = c)::INT)::DOUBLE / sum((label = c)::INT) END AS tpr,
       CASE WHEN sum((label <> c)::INT) = 0 THEN NULL
            ELSE sum((label <> c AND prediction = c)::INT)::DOUBLE / sum((label <> c)::INT) END AS fpr,
       CASE WHEN sum((prediction = c)::INT) = 0 THEN NULL
            ELSE sum((label = c AND prediction = c)::INT)::DOUBLE / sum((prediction = c)::INT)
       END AS precision
FROM labels, r GROUP BY c
"""

INACTIVITY_RULE_ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE sum((label = prediction)::INT)::DOUBLE / count(*) END AS accuracy
FROM ({_RULE_SQL})
"""

INACTIVITY_BREAKDOWN_SQL = """
WITH s AS (SELECT DISTINCT observation_date, subscriber_id, country, payment_method_type, rebill_period_in_months,
                  CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS label
           FROM subscribers WHERE NOT is_cancelled)
SELECT observation_date,
       concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(payment_method_type) = 0 THEN 'payment_method_type' END,
                 CASE WHEN grouping(rebill_period_in_months) = 0 THEN 'rebill_period_in_months' END) AS grouped_by,
       country, payment_method_type, rebill_period_in_months, count(*)::BIGINT AS subscribers,
       sum(label)::BIGINT AS inactive, sum(label) / count(*) AS inactive_share
FROM s GROUP BY observation_date, CUBE (country, payment_method_type, rebill_period_in_months)
"""

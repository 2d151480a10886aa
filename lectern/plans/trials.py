"""Free trials: which trials convert to paying subscriptions.

Countries are grouped into the four main markets, EUROPE and OTHER, and the
group is indexed as a model category (so trees split on it as a set, not a
number).  A depth-3 decision tree and a depth-3 random forest are fitted on
the training trials and compared on one hashed holdout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.hashing import split_part
from lectern.functions.rules import converted_label, country_group
from lectern.operators.modeling import SEED, accuracy, fitted_stage
from lectern.sources.tables import read_table

TRAIN_BUCKETS = 80
MAX_DEPTH = 3
FOREST_TREES = 20
NUMERIC_FEATURES = ["rebill_period", "chapter_access_count", "seconds_watched"]


# ---------------------------------------------------------------- DataFrame layer

def country_groups_of(trials: DataFrame) -> DataFrame:
    """(trial_id, country, country_group)."""
    return trials.select("trial_id", "country", country_group("country").alias("country_group"))


def labels_of(trials: DataFrame) -> DataFrame:
    """(trial_id, payments_made, converted)."""
    return trials.select("trial_id", "payments_made",
                         converted_label("payments_made").alias("converted"))


def country_index_of(trials: DataFrame) -> DataFrame:
    """(idx, country_group, trials): groups by falling frequency, ties by name."""
    counts = (country_groups_of(trials).groupBy("country_group")
              .agg(F.count(F.lit(1)).alias("trials")))
    w = Window.orderBy(F.col("trials").desc(), F.col("country_group").asc())
    return counts.select((F.row_number().over(w) - 1).cast("int").alias("idx"),
                         "country_group", "trials")


def model_rows_of(trials: DataFrame) -> DataFrame:
    """Trials with country group, label and part ('train' below bucket 80)."""
    return trials.select(
        "trial_id", country_group("country").alias("country_group"), *NUMERIC_FEATURES,
        converted_label("payments_made").cast("double").alias("label"),
        split_part("trial_id", TRAIN_BUCKETS).alias("part"))


def _features_pipeline() -> list:
    indexer = StringIndexer(inputCol="country_group", outputCol="country_idx",
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["country_idx", *NUMERIC_FEATURES],
                                outputCol="features")
    return [indexer, assembler]


@dataclass
class TrialModels:
    """Both fitted classifiers, their holdout accuracy and readable rules."""

    tree: PipelineModel
    forest: PipelineModel
    accuracy: DataFrame
    rules: DataFrame


def fit_trial_models(trials: DataFrame, seed: int = SEED) -> TrialModels:
    """Fit a depth-3 tree and forest on training trials; score the holdout.

    The country index is fitted on all trials, as the indexing report shows,
    so the model's categories and the report agree.
    """
    spark = trials.sparkSession
    rows = model_rows_of(trials).persist()
    train = rows.where(F.col("part") == "train")
    holdout = rows.where(F.col("part") == "holdout")
    try:
        prep = Pipeline(stages=_features_pipeline()).fit(rows)
        tree = Pipeline(stages=[prep, DecisionTreeClassifier(
            maxDepth=MAX_DEPTH, seed=seed, labelCol="label", featuresCol="features")]).fit(train)
        forest = Pipeline(stages=[prep, RandomForestClassifier(
            maxDepth=MAX_DEPTH, numTrees=FOREST_TREES, seed=seed, labelCol="label",
            featuresCol="features")]).fit(train)
    finally:
        rows.unpersist()
    scored = (tree.transform(holdout).select(F.lit("decision_tree").alias("model"), "label",
                                             "prediction")
              .unionByName(forest.transform(holdout)
                           .select(F.lit("random_forest").alias("model"), "label", "prediction")))
    right = F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)
    acc = scored.groupBy("model").agg(F.count(F.lit(1)).alias("holdout_rows"),
                                      F.sum(right).alias("right"))
    acc = acc.select("model", "holdout_rows",
                     F.try_divide(F.col("right").cast("double"), F.col("holdout_rows"))
                     .alias("accuracy"))
    text = []
    for name, model, kind in (("decision_tree", tree, DecisionTreeClassificationModel),
                              ("random_forest", forest, RandomForestClassificationModel)):
        for i, line in enumerate(fitted_stage(model, kind).toDebugString.splitlines(), start=1):
            text.append((name, i, line))
    rules = spark.createDataFrame(text, "model STRING, line_no INT, rule STRING")
    return TrialModels(tree, forest, acc, rules)


# ---------------------------------------------------------------- table layer

def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "free_trials")


def trial_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country group of every trial."""
    return country_groups_of(_trials(spark, data_dir))


def trial_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted label of every trial."""
    return labels_of(_trials(spark, data_dir))


def trial_country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model index of each country group."""
    return country_index_of(_trials(spark, data_dir))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the tree and the forest."""
    return fit_trial_models(_trials(spark, data_dir)).accuracy


def trial_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree's and forest's rules, one text line per row."""
    return fit_trial_models(_trials(spark, data_dir)).rules


# ---------------------------------------------------------------- reference SQL

_GROUP_SQL = """CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
     WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT',
                      'CY', 'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI',
                      'SK', 'FI', 'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
     ELSE 'OTHER' END"""

TRIAL_COUNTRY_GROUPS_SQL = f"SELECT trial_id, country, {_GROUP_SQL} AS country_group FROM free_trials"

TRIAL_LABELS_SQL = """
SELECT trial_id, payments_made, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS converted
FROM free_trials
"""

TRIAL_COUNTRY_INDEX_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, g) - 1)::INTEGER AS idx,
       g AS country_group, count(*)::BIGINT AS trials
FROM (SELECT {_GROUP_SQL} AS g FROM free_trials) GROUP BY g
"""

"""House prices: feature screening and a tuned linear price model.

Screening describes every numeric column and correlates columns with price,
each in a single aggregation pass.  The model indexes and one-hot encodes
condition, grade and zipcode, fits an elastic-net linear regression over a
3 x 3 grid on a validation split of the training sales, refits the winner on
all training sales and reports R-squared and RMSE on training and holdout
sales.  The holdout split hashes the house id, so both sales of a house fall
on the same side and the split never changes between runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.hashing import split_part
from lectern.functions.numbers import safe_ratio
from lectern.operators.modeling import (SEED, coefficient_terms, feature_names,
                                        feature_pipeline, features_as_array, fitted_stage,
                                        learned_coefficients, regression_metrics)
from lectern.operators.stats import corr_matrix, corr_with_target, describe_columns
from lectern.sources.tables import read_table

DESCRIBED = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront",
             "view", "condition", "grade", "sqft_above", "sqft_basement", "yr_built",
             "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15"]
SET_ASIDE = ["id", "date", "waterfront", "view", "condition", "grade", "yr_renovated", "zipcode",
             "lat", "long"]
SCREENED = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "sqft_above",
            "sqft_basement", "yr_built", "sqft_living15", "sqft_lot15"]
SHORT_LIST = ["price", "bedrooms", "bathrooms", "sqft_living", "floors", "sqft_above",
              "sqft_basement"]

NUMERIC_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percentage", "floors",
                    "waterfront"]
CATEGORICAL_FEATURES = ["condition", "grade", "zipcode"]
FEATURE_ORDER = ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percentage", "floors",
                 "condition", "grade", "zipcode", "waterfront"]
REG_PARAMS = [0.01, 0.1, 0.5]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
TRAIN_BUCKETS = 80
VALIDATION_TRAIN_RATIO = 0.8


# ---------------------------------------------------------------- DataFrame layer

def model_rows_of(houses: DataFrame) -> DataFrame:
    """Sales ready for modelling: zero-filled sqft_above, its fraction of the
    living area, and price as the label."""
    above = F.coalesce(F.col("sqft_above"), F.lit(0))
    return houses.select(
        "id", "date", F.col("price").alias("label"), "bedrooms", "bathrooms", "sqft_living",
        above.alias("sqft_above"), safe_ratio(above, "sqft_living").alias("sqft_above_percentage"),
        "floors", "waterfront", "condition", "grade", "zipcode")


def holdout_split_of(houses: DataFrame, train_below: int = TRAIN_BUCKETS) -> DataFrame:
    """(id, date, part): 'train' for md5 bucket of the id below 80, else 'holdout'."""
    return houses.select("id", "date", split_part("id", train_below).alias("part"))


def modelling_parts_of(houses: DataFrame) -> DataFrame:
    """Model rows with their part, rows with a NULL feature dropped."""
    rows = model_rows_of(houses).withColumn("part", split_part("id", TRAIN_BUCKETS))
    return rows.dropna(subset=FEATURE_ORDER)


def encoding_pipeline() -> Pipeline:
    """Index and one-hot encode categories, then assemble the features."""
    return feature_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, FEATURE_ORDER)


def feature_encoding_of(houses: DataFrame) -> DataFrame:
    """Encoding steps fitted on training sales and applied to every sale.

    Columns: id, date, part, label, features (array of doubles).  Categories
    unseen in training are kept as an extra (all-zero) category.
    """
    parts = modelling_parts_of(houses)
    fitted = encoding_pipeline().fit(parts.where(F.col("part") == "train"))
    encoded = fitted.transform(parts).select("id", "date", "part", "label", "features")
    return features_as_array(encoded)


@dataclass
class HousePriceFit:
    """The tuned model, its grid scores and its metrics per part."""

    model: PipelineModel
    grid: DataFrame
    metrics: DataFrame
    coefficients: DataFrame
    reg_param: float
    elastic_net_param: float

    def save(self, path: str) -> None:
        """Persist the fitted pipeline (encoders and the chosen regression)."""
        self.model.save(path)


def fit_house_price_model(houses: DataFrame, reg_params=REG_PARAMS,
                          elastic_net_params=ELASTIC_NET_PARAMS, seed: int = SEED,
                          parallelism: int = 9) -> HousePriceFit:
    """Tune, refit and score the house-price regression."""
    spark = houses.sparkSession
    parts = modelling_parts_of(houses).persist()
    train = parts.where(F.col("part") == "train")
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="auto")
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.elasticNetParam, list(elastic_net_params)).build())
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid,
                               evaluator=RegressionEvaluator(metricName="r2"),
                               trainRatio=VALIDATION_TRAIN_RATIO, seed=seed,
                               parallelism=parallelism)
    pipeline = Pipeline(stages=encoding_pipeline().getStages() + [tvs])
    try:
        model = pipeline.fit(train)
    finally:
        # the reports below are lazy and recompute from the tables if needed
        parts.unpersist()
    tvs_model = fitted_stage(model, TrainValidationSplitModel)
    scores = list(tvs_model.validationMetrics)
    best = max(range(len(scores)), key=lambda i: scores[i])
    grid_rows = [(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(scores[i]),
                  i == best) for i, pm in enumerate(grid)]
    grid_df = spark.createDataFrame(
        grid_rows, "reg_param DOUBLE, elastic_net_param DOUBLE, validation_r2 DOUBLE, "
                   "is_best BOOLEAN")
    chosen: LinearRegressionModel = tvs_model.bestModel
    metrics = regression_metrics(model.transform(parts), by=["part"])
    names = coefficient_terms(feature_names(model.transform(parts.limit(1))), CATEGORICAL_FEATURES)
    coef = [("intercept", float(chosen.intercept))] + [
        (name, float(v)) for name, v in zip(names, chosen.coefficients.toArray())]
    coef_df = spark.createDataFrame(coef, "term STRING, coefficient DOUBLE")
    return HousePriceFit(model, grid_df, metrics, coef_df, float(chosen.getRegParam()),
                         float(chosen.getElasticNetParam()))


# ---------------------------------------------------------------- table layer

def _houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def house_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every numeric house column."""
    return describe_columns(_houses(spark, data_dir), DESCRIBED)


def house_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each screened column with price (NULL as 0)."""
    return corr_with_target(_houses(spark, data_dir), "price", SCREENED)


def house_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between every ordered pair of short-listed columns."""
    return corr_matrix(_houses(spark, data_dir), SHORT_LIST)


def house_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """House sales prepared for price modelling."""
    return model_rows_of(_houses(spark, data_dir))


def house_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train and holdout split by house id."""
    return holdout_split_of(_houses(spark, data_dir))


def house_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors from encoding steps fitted on training sales."""
    return feature_encoding_of(_houses(spark, data_dir))


def house_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation R-squared of every grid candidate, winner marked."""
    return fit_house_price_model(_houses(spark, data_dir)).grid


def house_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared and RMSE of the tuned model on training and holdout sales."""
    return fit_house_price_model(_houses(spark, data_dir)).metrics


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen parameters, intercept and coefficients of the tuned house-price model."""
    return learned_coefficients(fit_house_price_model(_houses(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

HOUSE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM houses" for c in DESCRIBED)


def _corr_sql(a: str, b: str) -> str:
    x, y = f"coalesce({a}::DOUBLE, 0)", f"coalesce({b}::DOUBLE, 0)"
    den = f"sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y}))"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE regr_sxy({x}, {y}) / {den} END"


HOUSE_PRICE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_sql('price', c)} AS r FROM houses" for c in SCREENED)

HOUSE_CORR_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(a, b)} AS r FROM houses"
    for a in SHORT_LIST for b in SHORT_LIST)

HOUSE_MODEL_ROWS_SQL = """
SELECT id, date, price AS label, bedrooms, bathrooms, sqft_living,
       coalesce(sqft_above, 0) AS sqft_above,
       CASE WHEN sqft_living = 0 THEN NULL
            ELSE coalesce(sqft_above, 0)::DOUBLE / sqft_living END AS sqft_above_percentage,
       floors, waterfront, condition, grade, zipcode
FROM houses
"""

HOUSE_HOLDOUT_SPLIT_SQL = """
SELECT id, date,
       CASE WHEN ('0x' || left(md5('42:' || id::VARCHAR), 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'holdout' END AS part
FROM houses
"""

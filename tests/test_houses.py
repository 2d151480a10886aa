"""House screening statistics, split and price model."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.operators.stats import corr_matrix, corr_with_target, describe_columns
from lectern.plans import houses
from tests.helpers import assert_matches_sql


def test_correlation_literal(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, None), (4, 8)], "a INT, b INT")
    zero = corr_with_target(df, "a", ["b"]).first().r
    pair = corr_with_target(df, "a", ["b"], zero_fill=False).first().r
    assert zero == pytest.approx(0.529150, abs=1e-6) and pair == pytest.approx(1.0)


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a INT, b INT")
    m = {(r.column_a, r.column_b): r.r for r in corr_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "a")] == pytest.approx(1.0) and m[("a", "b")] is None and m[("b", "b")] is None


def test_describe_small(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x DOUBLE")
    r = describe_columns(df, ["x"]).first()
    assert (r.n, r.mean, r.min, r.max) == (2, 2.0, 1.0, 3.0)
    assert r.stddev == pytest.approx(math.sqrt(2))


@pytest.mark.parametrize("job,sql", [
    (houses.house_describe, houses.HOUSE_DESCRIBE_SQL),
    (houses.house_price_correlations, houses.HOUSE_PRICE_CORRELATIONS_SQL),
    (houses.house_corr_matrix, houses.HOUSE_CORR_MATRIX_SQL),
    (houses.house_model_rows, houses.HOUSE_MODEL_ROWS_SQL),
    (houses.house_holdout_split, houses.HOUSE_HOLDOUT_SPLIT_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, d), d, sql)


def test_price_model(spark, small_dir):
    fit = houses.fit_house_price_model(houses._houses(spark, small_dir))
    grid = fit.grid.collect()
    assert len(grid) == 9 and sum(r.is_best for r in grid) == 1
    best = max(grid, key=lambda r: r.validation_r2)
    assert best.is_best and all(r.validation_r2 <= 1 for r in grid)
    assert (best.reg_param, best.elastic_net_param) == (fit.reg_param, fit.elastic_net_param)
    metrics = {r.part: r for r in fit.metrics.collect()}
    assert metrics["holdout"].r2 > 0.5
    # metrics agree with the model's own predictions
    scored = fit.model.transform(houses.modelling_parts_of(houses._houses(spark, small_dir)))
    hold = scored.where(F.col("part") == "holdout").select("label", "prediction").toPandas()
    y, p = hold.label.to_numpy(), hold.prediction.to_numpy()
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert metrics["holdout"].r2 == pytest.approx(r2, rel=1e-9)
    assert metrics["holdout"].rows == len(hold)
    assert metrics["holdout"].rmse == pytest.approx(np.sqrt(((y - p) ** 2).mean()), rel=1e-9)


def test_encoding_keeps_unseen(spark, small_dir):
    enc = houses.house_feature_encoding(spark, small_dir)
    sizes = {r.n for r in enc.select(F.size("features").alias("n")).distinct().collect()}
    assert len(sizes) == 1


def test_unseen_holdout_category_is_kept(spark):
    import hashlib
    from lectern.sources.schemas import HOUSES

    def bucket(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100

    holdout_id = next(i for i in range(1, 500) if bucket(i) >= 80)
    rows = []
    for i in range(1, 200):
        zipcode = 99999 if i == holdout_id else 98000 + i % 3
        rows.append((i, "20240101T000000", 300000.0 + i, 3, 2.0, 1500 + i, 5000, 1.0, 0, 0,
                     3, 7, 1200, 300, 1990, 0, zipcode, 47.5, -122.2, 1500, 5000))
    df = spark.createDataFrame(rows, HOUSES)
    enc = {r.id: r for r in houses.feature_encoding_of(df).collect()}
    assert enc[holdout_id].part == "holdout"
    sizes = {len(r.features) for r in enc.values()}
    assert len(sizes) == 1


def test_coefficients_reproduce_the_metrics(spark, small_dir):
    rows = houses.house_price_coefficients(spark, small_dir).collect()
    learned = {r.term: r.coefficient for r in rows}
    parts = houses.modelling_parts_of(houses._houses(spark, small_dir)).toPandas()
    categories = {f"{c}={v}" for c in houses.CATEGORICAL_FEATURES for v in parts[c].unique()}
    numbers = [t for t in learned if "=" not in t and t != "intercept"]
    assert set(learned) - {"intercept", *numbers} <= categories and len(learned) == len(rows)
    predicted = learned["intercept"] + sum(learned[n] * parts[n] for n in numbers)
    for c in houses.CATEGORICAL_FEATURES:
        predicted += [learned.get(f"{c}={v}", 0.0) for v in parts[c]]
    for r in houses.house_price_model(spark, small_dir).collect():
        error = (predicted - parts.label)[parts.part == r.part]
        assert r.rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6)

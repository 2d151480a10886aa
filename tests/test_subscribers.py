"""Subscriber preparation, rule evaluation and tuned models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lectern.operators.modeling import label_rates
from lectern.plans import subscribers as subs
from tests.helpers import assert_matches_sql


def test_labels_literal(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, None)], "subscriber_id BIGINT, label INT")
    df = df.withColumn("label", F.coalesce("label", F.lit(0)))
    got = {r.subscriber_id: r.inactive for r in subs.activity_labels_of(df).collect()}
    assert got == {1: 0, 2: 1, 3: 1}


def test_rates_literal(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "label INT, prediction INT")
    rates = {r.label: (r.tpr, r.fpr, r.precision) for r in label_rates(df).collect()}
    assert rates[1] == pytest.approx((0.5, 1 / 3, 0.5))
    assert rates[0] == pytest.approx((2 / 3, 0.5, 2 / 3))


def test_one_hot_matches_index(spark, small_dir):
    feats = subs._features(spark, small_dir)
    index = {(r.column_name, r.value): r.idx for r in subs.category_index_of(feats).collect()}
    sizes = {}
    for (c, _), _i in index.items():
        sizes[c] = sizes.get(c, 0) + 1
    for r in subs.one_hot_of(feats).limit(500).collect():
        assert len(r.indicators) == sizes[r.column_name] - 1
        expect = [1.0 if i == r.idx else 0.0 for i in range(sizes[r.column_name] - 1)]
        assert r.indicators == expect
    # frequency ties break by text, so '12' precedes '6'
    rebill = sorted((i, v) for (c, v), i in index.items() if c == "rebill_period_in_months")
    assert len(rebill) == 3


@pytest.mark.parametrize("job,sql", [
    (subs.subscriber_features, subs.SUBSCRIBER_FEATURES_SQL),
    (subs.subscriber_category_index, subs.SUBSCRIBER_CATEGORY_INDEX_SQL),
    (subs.subscriber_activity_labels, subs.SUBSCRIBER_ACTIVITY_LABELS_SQL),
    (subs.inactivity_rule_confusion, subs.INACTIVITY_RULE_CONFUSION_SQL),
    (subs.inactivity_rule_rates, subs.INACTIVITY_RULE_RATES_SQL),
    (subs.inactivity_rule_accuracy, subs.INACTIVITY_RULE_ACCURACY_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, d), d, sql)


def test_views_forecast(spark, small_dir):
    fit = subs.fit_views_forecast(subs._features(spark, small_dir))
    m = {r.part: r for r in fit.metrics.collect()}
    assert m["holdout"].r2 > 0.3
    terms = {r.term for r in fit.coefficients.collect()}
    assert {"reg_param", "elastic_net_param", "intercept"} <= terms


def test_inactivity_model(spark, small_dir):
    fit = subs.fit_inactivity_model(subs._features(spark, small_dir))
    m = {r.part: r for r in fit.metrics.collect()}
    cm = fit.confusion.where(F.col("part") == "holdout").collect()
    n = sum(r.n for r in cm)
    right = sum(r.n for r in cm if r.label == r.prediction)
    assert m["holdout"].rows == n and m["holdout"].accuracy == pytest.approx(right / n)
    majority = max(sum(r.n for r in cm if r.label == c) for c in (0, 1)) / n
    assert m["holdout"].accuracy >= majority


def test_forecast_coefficients_are_named(spark, small_dir):
    fit = subs.fit_views_forecast(subs._features(spark, small_dir))
    terms = [r.term for r in fit.coefficients.collect()]
    assert terms[:7] == ["reg_param", "elastic_net_param", "intercept", "first_sub", "age",
                         "all_time_views", "last_month_views"]
    assert any(t.startswith("country=") for t in terms)
    assert "country" in terms  # NULL is a category of its own
    assert fit.reg_param in subs.REG_PARAMS and fit.elastic_net_param in subs.ELASTIC_NET_PARAMS


def test_saved_model_scores_every_active_subscriber(spark, tiny_dir):
    scores = subs.inactivity_scores(spark, tiny_dir).toPandas()
    active = spark.read.parquet(f"{tiny_dir}/subscribers.parquet").where("is_cancelled = false")
    assert len(scores) == active.select("subscriber_id", "observation_date").distinct().count()
    assert scores.probability.between(0, 1).all()
    assert ((scores.probability > 0.5) == (scores.prediction == 1)).all()

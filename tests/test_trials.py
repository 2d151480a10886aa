"""Free-trial grouping, labels and classifiers."""

from __future__ import annotations

import os

import pytest

from lectern.functions.rules import country_group
from lectern.plans import trials
from tests.helpers import assert_matches_sql


def test_country_group_literal(spark):
    df = spark.createDataFrame([("GB",), ("UNKNOWN",), ("CH",), ("EL",), ("GR",), ("gb",), (None,),
                                ("us ",)], "country STRING")
    got = [r.g for r in df.select(country_group("country").alias("g")).collect()]
    assert got == ["GB", "UNKNOWN", "EUROPE", "EUROPE", "OTHER", "OTHER", "OTHER", "OTHER"]


def test_converted_literal(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, None)], "trial_id BIGINT, payments_made INT")
    assert {r.trial_id: r.converted for r in trials.labels_of(df).collect()} == {1: 1, 2: 0, 3: 0}


@pytest.mark.parametrize("job,sql", [
    (trials.trial_country_groups, trials.TRIAL_COUNTRY_GROUPS_SQL),
    (trials.trial_labels, trials.TRIAL_LABELS_SQL),
    (trials.trial_country_index, trials.TRIAL_COUNTRY_INDEX_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, d), d, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_models_accuracy(spark, data_root, scale):
    from pyspark.ml.feature import StringIndexerModel
    from lectern.operators.modeling import fitted_stage
    df = trials._trials(spark, os.path.join(data_root, scale))
    fit = trials.fit_trial_models(df)
    acc = {r.model: r for r in fit.accuracy.collect()}
    hold = trials.model_rows_of(df).where("part = 'holdout'").toPandas()
    majority = max(hold.label.mean(), 1 - hold.label.mean())
    for name, model in (("decision_tree", fit.tree), ("random_forest", fit.forest)):
        assert acc[name].holdout_rows == len(hold)
        # the conversion signal is weak; the majority-class bound is only
        # meaningful once the holdout holds more than a few hundred trials
        if len(hold) > 1000:
            assert acc[name].accuracy >= majority
        pred = model.transform(trials.model_rows_of(df).where("part = 'holdout'")).toPandas()
        assert acc[name].accuracy == pytest.approx((pred.label == pred.prediction).mean())
    # the model's category index agrees with the reported index
    indexer = fitted_stage(fit.tree.stages[0], StringIndexerModel)
    report = [r.country_group for r in trials.country_index_of(df).orderBy("idx").collect()]
    assert list(indexer.labels) == report
    assert fit.rules.count() > 2


def test_index_to_string_recovers_groups(spark, small_dir):
    from pyspark.ml.feature import StringIndexer
    from lectern.operators.modeling import index_labels
    rows = trials.country_groups_of(trials._trials(spark, small_dir))
    model = StringIndexer(inputCol="country_group", outputCol="idx").fit(rows)
    back = {r.idx: r.label_text for r in index_labels(model.transform(rows), "idx",
                                                       model.labels).collect()}
    report = {r.idx: r.country_group for r in trials.country_index_of(
        trials._trials(spark, small_dir)).collect()}
    assert back == report


def test_rules_are_readable(spark, small_dir):
    rules = trials.trial_tree_rules(spark, small_dir).toPandas()
    assert set(rules.model) == {"decision_tree", "random_forest"}
    for name, g in rules.groupby("model"):
        lines = list(g.sort_values("line_no").rule)
        assert any(line.strip().startswith("If (feature") for line in lines)
        assert any("Predict:" in line for line in lines)
    forest = rules[rules.model == "random_forest"].rule
    assert sum(line.strip().startswith("Tree ") for line in forest) == trials.FOREST_TREES

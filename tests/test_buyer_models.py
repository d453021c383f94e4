"""The buyer models: what is reported of them equals plain arithmetic on their predictions."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eddy.operators import models as ML
from eddy.plans import buyer_models, web_analytics


def _auc(scored) -> float:
    """The share of pairs of a buyer and another visitor in which the buyer scores higher; equal scores count half."""
    rows = scored.select(vector_to_array("probability")[1].alias("p"), "label").collect()
    yes, no = [r.p for r in rows if r.label == 1], [r.p for r in rows if r.label == 0]
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def test_models_report_what_they_predict(spark, mid_dir):
    trained = {buyer_models.BASELINE: buyer_models.train_baseline_buyer_model(spark, mid_dir).first(),
               buyer_models.FULL: buyer_models.train_full_buyer_model(spark, mid_dir).first()}
    reported = {r.model: r for r in buyer_models.evaluate_buyer_models(spark, mid_dir).collect()}
    for name, rows_of in ((buyer_models.BASELINE, buyer_models._baseline_rows), (buyer_models.FULL, buyer_models._full_rows)):
        model = buyer_models.load(spark, mid_dir, name)
        seen = rows_of(spark, mid_dir, *web_analytics.TRAIN_RANGE)
        assert trained[name].training_rows == seen.count()
        assert trained[name].train_roc_auc == pytest.approx(_auc(model.transform(seen)), abs=1e-6)
        assert trained[name].train_roc_auc >= 0.5
        assert reported[name].roc_auc == pytest.approx(_auc(model.transform(rows_of(spark, mid_dir, *web_analytics.EVAL_RANGE))), abs=1e-6)
    print({n: r.roc_auc for n, r in reported.items()})
    assert reported["full"].roc_auc >= reported["baseline"].roc_auc - 0.02

    predicted = buyer_models.predict_return_buyers(spark, mid_dir).collect()
    assert len(predicted) == web_analytics.feature_rows(spark, mid_dir, *web_analytics.PREDICT_RANGE).count() > 0
    assert all(r.predicted_will_buy_on_return_visit == (r.probability > 0.5) for r in predicted)
    labels = [r.predicted_will_buy_on_return_visit for r in predicted]
    assert labels == sorted(labels, reverse=True)


def test_models_train_in_a_session_that_has_observed_a_query(spark, mid_dir):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    for train in (buyer_models.train_baseline_buyer_model, buyer_models.train_full_buyer_model):
        assert 0.5 <= train(spark, mid_dir).first().train_roc_auc <= 1


def test_quality_bands(spark):
    """Each bound belongs to the band below it."""
    aucs = [(0.95, "good"), (0.9, "fair"), (0.85, "fair"), (0.8, "not great"), (0.7, "poor"), (0.5, "poor")]
    df = spark.createDataFrame(aucs, "auc double, want string")
    assert df.filter(ML.quality_band(F.col("auc")) != F.col("want")).count() == 0

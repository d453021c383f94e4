"""Train, evaluate and apply the return-buyer models on first-visit sessions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import models as ML
from eddy.plans import web_analytics as WA

# The last training months, on which the penalty of the full model is chosen; the months of evaluation have no part in it.
CHOICE_START, BEFORE_CHOICE = "20170301", "20170228"
BASELINE = "baseline"
FULL = "full"


def _baseline_rows(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    return ML.prepare(WA.labelled_first_visits(spark, tables_dir, start, end), ML.BASELINE_NUMERIC)


def _full_rows(spark: SparkSession, tables_dir: str, start: str, end: str, sep: str = "") -> DataFrame:
    return ML.prepare(WA.feature_rows(spark, tables_dir, start, end, sep), ML.FULL_NUMERIC, ML.FULL_CATEGORIES)


def _penalty(spark: SparkSession, tables_dir: str) -> float:
    start, end = WA.TRAIN_RANGE
    return ML.best_penalty(_full_rows(spark, tables_dir, start, BEFORE_CHOICE), _full_rows(spark, tables_dir, CHOICE_START, end))


def _train(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    start, end = WA.TRAIN_RANGE
    rows = _baseline_rows(spark, tables_dir, start, end) if name == BASELINE else _full_rows(spark, tables_dir, start, end)
    rows = rows.persist()
    try:
        pipeline = ML.baseline_pipeline() if name == BASELINE else ML.full_pipeline(_penalty(spark, tables_dir))
        # read back, as a freshly fitted model holds the session and can't always be sent to tasks
        model = PipelineModel.load(ML.save_model(spark, pipeline.fit(rows), name, tables_dir))
        n = rows.count()
        auc = ML.roc_auc(model.transform(rows))
    finally:
        rows.unpersist()
    return spark.createDataFrame([(n, auc)], "training_rows bigint, train_roc_auc double")


def train_baseline_buyer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the bounces + time-on-site model; returns training rows and training AUC."""
    return _train(spark, tables_dir, BASELINE)


def train_full_buyer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the nine-feature model; returns training rows and training AUC."""
    return _train(spark, tables_dir, FULL)


def load(spark: SparkSession, tables_dir: str, name: str) -> PipelineModel:
    """Newest saved model of ``name`` trained on these tables, training one first when there is none."""
    path = ML.latest_model_path(spark, name, tables_dir)
    if path is None:
        _train(spark, tables_dir, name)
        path = ML.latest_model_path(spark, name, tables_dir)
    return PipelineModel.load(path)


def evaluate_buyer_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of both saved models on the evaluation months, with a quality band."""
    start, end = WA.EVAL_RANGE
    out = []
    for name, rows in ((BASELINE, _baseline_rows(spark, tables_dir, start, end)), (FULL, _full_rows(spark, tables_dir, start, end))):
        out.append((name, ML.roc_auc(load(spark, tables_dir, name).transform(rows))))
    df = spark.createDataFrame(out, "model string, roc_auc double")
    return df.withColumn("model_quality", ML.quality_band(F.col("roc_auc")))


def predict_return_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score first visits of the prediction month with the full model, sorted by predicted label."""
    start, end = WA.PREDICT_RANGE
    rows = _full_rows(spark, tables_dir, start, end, sep="-")
    scored = load(spark, tables_dir, FULL).transform(rows)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    out = scored.select(
        "unique_session_id", ML.LABEL, *ML.FULL_NUMERIC, *ML.FULL_CATEGORIES,
        (p1 > 0.5).cast("int").alias("predicted_will_buy_on_return_visit"),
        p1.alias("probability"),
    )
    return out.orderBy(F.desc("predicted_will_buy_on_return_visit"), "unique_session_id")

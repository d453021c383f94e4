"""Purchase-propensity models: logistic regression on first-visit features, with a versioned model registry.

Models are saved to new folders below the shared work folder and recorded in a registry table (Parquet,
append-only). Loading picks the newest entry for a name, so a new training replaces the earlier model for every
reader without deleting any file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import run_dir, stable_dir

LABEL = "will_buy_on_return_visit"
BASELINE_NUMERIC = ["bounces", "time_on_site"]
FULL_NUMERIC = ["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"]
FULL_CATEGORIES = ["source", "medium", "channelGrouping", "deviceCategory", "country"]


def baseline_pipeline() -> Pipeline:
    """Logistic regression on bounces and time on site."""
    cast = VectorAssembler(inputCols=[f"{c}_d" for c in BASELINE_NUMERIC], outputCol="features")
    return Pipeline(stages=[cast, LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)])


PENALTIES = (0.03, 0.01)


def full_pipeline(penalty: float) -> Pipeline:
    """Logistic regression on four numeric features (missing values imputed) and five one-hot categories.

    Unseen, null and empty categories each map to a category of their own.
    """
    imputer = Imputer(inputCols=[f"{c}_d" for c in FULL_NUMERIC], outputCols=[f"{c}_i" for c in FULL_NUMERIC], strategy="mean")
    index = StringIndexer(inputCols=[f"{c}_c" for c in FULL_CATEGORIES], outputCols=[f"{c}_x" for c in FULL_CATEGORIES], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_x" for c in FULL_CATEGORIES], outputCols=[f"{c}_v" for c in FULL_CATEGORIES],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_i" for c in FULL_NUMERIC] + [f"{c}_v" for c in FULL_CATEGORIES],
                               outputCol="features")
    # Lasso penalty: with few training rows most one-hot columns are noise, and L1 drops them.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=penalty, elasticNetParam=1.0)
    return Pipeline(stages=[imputer, index, onehot, assemble, lr])


def best_penalty(earlier: DataFrame, later: DataFrame) -> float:
    """The penalty whose model of ``earlier`` rows ranks ``later`` rows best; of equal ones the strongest."""
    *features, regression = full_pipeline(PENALTIES[0]).getStages()
    prepared = Pipeline(stages=features).fit(earlier)
    earlier, later = (prepared.transform(rows).select("features", "label").persist() for rows in (earlier, later))
    try:
        fit = lambda penalty: read_back(regression.fit(earlier, {regression.regParam: penalty, regression.maxIter: 30}), later.sparkSession)
        return max(PENALTIES, key=lambda penalty: roc_auc(fit(penalty).transform(later)))
    finally:
        earlier.unpersist()
        later.unpersist()


def read_back(model: LogisticRegressionModel, spark: SparkSession) -> LogisticRegressionModel:
    """The model without its training summary.

    The summary holds the session, which cannot be sent to tasks once any query of the session has used an Observation.
    """
    path = run_dir(spark, "tried-models")
    model.save(path)
    return LogisticRegressionModel.load(path)


EMPTY_CATEGORY = "(empty)"


def prepare(rows: DataFrame, numeric: list[str], categories: list[str] | None = None) -> DataFrame:
    """Double copies of the numeric features, a double label, and category copies where the empty string is
    a named category (attribute names cannot be empty), as MLlib expects."""
    out = rows.withColumns({f"{c}_d": F.col(c).cast("double") for c in numeric}).withColumn("label", F.col(LABEL).cast("double"))
    for c in categories or []:
        out = out.withColumn(f"{c}_c", F.when(F.col(c) == "", F.lit(EMPTY_CATEGORY)).otherwise(F.col(c)))
    return out


def roc_auc(scored: DataFrame) -> float:
    """Exact area under the ROC curve of P(label 1); tied scores count half (no binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))


def quality_band(auc):
    """Band of an AUC: good above .9, fair above .8, not great above .7, else poor."""
    return (F.when(auc > 0.9, "good").when(auc > 0.8, "fair").when(auc > 0.7, "not great").otherwise("poor"))


# ---- registry ------------------------------------------------------------------------------------------------

def registry_path(spark: SparkSession) -> str:
    return f"{stable_dir(spark, 'models')}/registry"


def save_model(spark: SparkSession, model: PipelineModel, name: str, trained_on: str) -> str:
    """Save to a new folder and record it as the newest model called ``name``."""
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    path = f"{stable_dir(spark, 'models')}/{name}/{version}"
    model.save(path)
    entry = spark.createDataFrame([(name, version, path, trained_on, time.time())],
                                  "name string, version string, path string, trained_on string, saved_at double")
    entry.write.mode("append").parquet(registry_path(spark))
    return path


def latest_model_path(spark: SparkSession, name: str, trained_on: str | None = None) -> str | None:
    """Path of the newest model called ``name`` (optionally trained on the given tables), or None."""
    try:
        reg = spark.read.parquet(registry_path(spark))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    reg = reg.filter(F.col("name") == name)
    if trained_on is not None:
        reg = reg.filter(F.col("trained_on") == trained_on)
    row = reg.orderBy(F.desc("saved_at"), F.desc("version")).select("path").first()
    return row.path if row else None

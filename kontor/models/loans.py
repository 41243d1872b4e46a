"""Loan default model: predict bad loans (status B or D) from pre-loan account behaviour.

Scores are cross-fitted: loans are split into five folds by a hash of their
id, and each loan is scored by a regularised logistic regression trained on
the other four folds, so every score is out of sample. A final model trained
on all labelled loans is saved for scoring running loans.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.models.features import LOAN_FEATURES, loan_features
from kontor.operators.ranking import global_row_number
from kontor.sources.tables import read_table
from kontor.streaming.locations import new_run

FOLDS = 5
BAD_STATUSES = ("B", "D")


def _pipeline(seed: int = 7) -> Pipeline:
    assemble = VectorAssembler(inputCols=list(LOAN_FEATURES), outputCol="raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05, elasticNetParam=0.0,
                               maxIter=200)
    return Pipeline(stages=[assemble, scale, model])


def labelled_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans with a status, labelled 1 for bad (B or D), with their features."""
    loans = read_table(spark, root, "loan").where(F.col("status").isNotNull())
    feats = loan_features(spark, root, loans)
    labels = loans.select("loan_id", F.col("status").isin(*BAD_STATUSES).cast("int").alias("label"))
    return feats.join(labels, "loan_id")


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def cross_fitted_scores(data: DataFrame, folds: int = FOLDS, seed: int = 7) -> DataFrame:
    """Out-of-fold scores: each loan scored by a model that never saw its fold."""
    data = data.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "loan_id"), F.lit(folds)).cast("int")).cache()
    parts = []
    for k in range(folds):
        model = _pipeline(seed).fit(data.where(F.col("fold") != k))
        parts.append(_score(model, data.where(F.col("fold") == k)).select("loan_id", "label", "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def area_under_roc(scores: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(
        scores.withColumn("label", F.col("label").cast("double")))


def train_default_model(spark: SparkSession, root: str, model_path: str) -> tuple[DataFrame, float]:
    """Cross-fitted scores and their AUC; saves the model trained on all labelled loans at ``model_path``."""
    data = labelled_loans(spark, root).cache()
    scores = cross_fitted_scores(data).cache()
    auc = area_under_roc(scores)
    final = _pipeline().fit(data)
    final.write().overwrite().save(model_path + "/model")
    spark.createDataFrame([(json.dumps({"cross_fitted_auc": auc, "loans": data.count()}),)], "metrics string") \
        .coalesce(1).write.mode("overwrite").text(model_path + "/metrics")
    return scores.select("loan_id", F.col("label").cast("int").alias("label"), "score"), auc


def loan_default_model(spark: SparkSession, root: str) -> DataFrame:
    """Cross-fitted default scores of every labelled loan (the model is saved under the shared folder)."""
    scores, _ = train_default_model(spark, root, new_run(spark, "loan_default_model"))
    return scores


def score_running_loans(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Running loans (status C or D) scored with a saved model and ranked by risk."""
    model = PipelineModel.load(model_path + "/model")
    loans = read_table(spark, root, "loan").where(F.col("status").isin("C", "D"))
    feats = loan_features(spark, root, loans).join(loans.select("loan_id", "status", "amount"), "loan_id")
    scored = _score(model, feats).select("loan_id", "account_id", "status", "amount", "score")
    return global_row_number(scored, [F.col("score").desc(), F.col("loan_id")], "risk_rank")


def loan_default_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on all labelled loans under ``root``, then score and rank the running loans."""
    path = new_run(spark, "loan_default_scores")
    train_default_model(spark, root, path)
    return score_running_loans(spark, root, path)

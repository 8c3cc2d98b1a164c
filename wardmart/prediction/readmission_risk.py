"""Predict the probability of readmission after an inpatient stay, using features known at discharge."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from wardmart.model.history import with_readmission_outcome
from wardmart.model.star import StarSchema
from wardmart.prediction.cases import DISCHARGE_FEATURES, build_completed_stay_features
from wardmart.prediction.training import train
from wardmart.reports.readmissions import STAY_INTERVAL_COLUMNS

# Fallback prediction used when there is no training data.
DEFAULT_RISK = 0.15


def build_labelled_cases(star: StarSchema) -> DataFrame:
    """Return features and the ``was_followed`` readmission label for completed stays with a patient ID."""
    features_df = build_completed_stay_features(star).where(
        "source_patient_id IS NOT NULL"
    )
    return with_readmission_outcome(
        features_df, star.facts(*STAY_INTERVAL_COLUMNS, inpatient_only=True)
    )


def fit(training_df: DataFrame, model_path: str) -> PipelineModel | None:
    """Train and save the model. Logistic regression keeps the predicted probabilities calibrated."""
    labelled_df = training_df.withColumn("label", col("was_followed").cast("double"))
    return train(
        LogisticRegression(family="binomial"),
        labelled_df,
        DISCHARGE_FEATURES,
        model_path,
    )


def score(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Return ``encounter_id``, ``was_followed`` and the predicted ``risk`` for each stay."""
    risk = vector_to_array(col("probability"))[1] if model else lit(DEFAULT_RISK)
    scored_df = model.transform(features_df) if model else features_df
    return scored_df.select("encounter_id", "was_followed", risk.alias("risk"))


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count, mean predicted risk, observed readmission rate and ROC AUC."""
    labelled_df = predictions.withColumn("label", col("was_followed").cast("double"))
    metrics = labelled_df.agg(
        count("*").alias("cases"),
        avg("risk").alias("mean_risk"),
        avg("label").alias("followed_share"),
    ).first()
    has_both_classes = metrics.cases and 0 < metrics.followed_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(labelled_df) if has_both_classes else None
    return {**metrics.asDict(), "area_under_roc": auc}

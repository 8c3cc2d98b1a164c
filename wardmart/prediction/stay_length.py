"""Predict inpatient length of stay, using features known at admission."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p

from wardmart.functions.dates import timestamp_ntz_literal
from wardmart.model.declarations import Table
from wardmart.prediction.cases import HAS_VALID_DISCHARGE, ADMISSION_FEATURES
from wardmart.prediction.training import train
from wardmart.sources.files import Folder

FORECASTS = Table("forecast_open_stays")

# Fallback prediction used when there is no training data.
DEFAULT_STAY_HOURS = 72.0


def fit(training_df: DataFrame, model_path: str) -> PipelineModel | None:
    """Train and save the model.

    The target is ``log1p`` of the hours: effects on length of stay are multiplicative, very long
    stays carry less weight, and the prediction estimates the median, which minimizes absolute error.
    """
    labelled_df = training_df.withColumn("label", log1p("length_of_stay_hours"))
    return train(
        LinearRegression(solver="l-bfgs"), labelled_df, ADMISSION_FEATURES, model_path
    )


def load_or_train_model(stays: DataFrame, folder: Folder) -> PipelineModel | None:
    """Load the model from ``folder``, or train one on the completed ``stays`` if none exists."""
    model_path = folder.locate("model")
    return (
        PipelineModel.load(model_path)
        if folder.has("model")
        else fit(stays.where(HAS_VALID_DISCHARGE), model_path)
    )


def score(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Return ``encounter_id``, ``actual_hours`` and the predicted ``expected_hours`` for each stay."""
    return _with_expected_hours(model, features_df).selectExpr(
        "encounter_id", "length_of_stay_hours AS actual_hours", "expected_hours"
    )


def forecast(
    model: PipelineModel | None, stays: DataFrame, as_of: date | datetime
) -> DataFrame:
    """Build the :data:`FORECASTS` rows: the expected discharge time and an overdue flag for each open stay."""
    return (
        _with_expected_hours(model, stays.where("discharge_date IS NULL"))
        .selectExpr(
            "encounter_id",
            "source_department_id AS department_id",
            "encounter_date",
            "expected_hours",
            "encounter_date + floor(expected_hours) * INTERVAL 1 HOUR AS expected_discharge",
        )
        .withColumn(
            "is_overdue", col("expected_discharge") < timestamp_ntz_literal(as_of)
        )
    )


def quality(predictions: DataFrame, training_df: DataFrame) -> dict[str, float | None]:
    """Return the row count and the mean absolute errors of ``predictions`` and a training-median baseline."""
    (median,) = training_df.agg(F.median("length_of_stay_hours")).first()
    actual = col("actual_hours")
    metrics_df = predictions.agg(
        count("*").alias("cases"),
        avg(F.abs(actual - col("expected_hours"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median))).alias("baseline_error"),
    )
    return metrics_df.first().asDict()


def _with_expected_hours(model: PipelineModel | None, stays: DataFrame) -> DataFrame:
    expected_hours = (
        greatest(expm1("prediction"), lit(0.0)) if model else lit(DEFAULT_STAY_HOURS)
    )
    return (model.transform(stays) if model else stays).withColumn(
        "expected_hours", expected_hours
    )

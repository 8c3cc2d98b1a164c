"""Jobs that train the length-of-stay and readmission models on earlier stays and score later ones."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmart.functions.dates import DateRange, timestamp_ntz_literal
from wardmart.plans.common import FULL_EXTRACT_DAY, derive_star, open_warehouse
from wardmart.prediction import readmission_risk, stay_length
from wardmart.prediction.cases import build_completed_stay_features, build_stay_features
from wardmart.sources.files import Folder
from wardmart.sources.scratch import new_scratch_path, stage

log = logging.getLogger(__name__)


def expected_stay_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    admitted: DateRange = DateRange(date(2025, 1, 1), date(2026, 12, 31)),
) -> DataFrame:
    """Predict length of stay in hours for the ``admitted`` period, training on stays discharged before it."""
    folder = Folder(spark, model_dir or new_scratch_path(spark, "stay-model"))
    features_df = stage(build_completed_stay_features(derive_star(spark, source_dir)))
    training_df = features_df.where(
        col("discharge_date") < timestamp_ntz_literal(admitted.first)
    )
    model = stay_length.fit(training_df, folder.locate("model"))
    predictions = stay_length.score(
        model, features_df.where(admitted.holds("encounter_date"))
    )
    _save_metrics(folder, stay_length.quality(predictions, training_df))
    return predictions


def forecast_open_stays(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    now: date = FULL_EXTRACT_DAY,
) -> DataFrame:
    """Publish the expected discharge time and an overdue flag for each open stay.

    Reuses the model in ``model_dir`` if there is one; otherwise trains one on all completed stays.
    """
    folder = Folder(spark, model_dir or new_scratch_path(spark, "stay-model"))
    stays = stage(build_stay_features(derive_star(spark, source_dir)))
    forecasts = stay_length.forecast(
        stay_length.load_or_train_model(stays, folder), stays, now
    )
    return open_warehouse(spark).publish(stay_length.FORECASTS, forecasts)


def readmission_risk_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    trained_before: date = date(2024, 12, 1),
    discharged: DateRange = DateRange(date(2025, 1, 1), date(2026, 11, 30)),
) -> DataFrame:
    """Predict readmission risk for stays in the ``discharged`` period, training on earlier discharges.

    The default training cutoff is a month before the period, so all labels are known when it starts.
    """
    folder = Folder(spark, model_dir or new_scratch_path(spark, "risk-model"))
    labelled_df = stage(
        readmission_risk.build_labelled_cases(derive_star(spark, source_dir))
    )
    training_df = labelled_df.where(
        col("discharge_date") < timestamp_ntz_literal(trained_before)
    )
    model = readmission_risk.fit(training_df, folder.locate("model"))
    predictions = readmission_risk.score(
        model, labelled_df.where(discharged.holds("discharge_date"))
    )
    _save_metrics(folder, readmission_risk.evaluate(predictions))
    return predictions


def _save_metrics(folder: Folder, metrics: Mapping[str, float | None]) -> None:
    """Write the holdout evaluation metrics next to the model and log them."""
    folder.create_text("quality.json", json.dumps(metrics, indent=1))
    log.info("model in %s: %s", folder.path, metrics)

"""Tests for the length-of-stay and readmission risk models on held-out data."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from tests.support import (
    parse_timestamp,
    create_source_dfs,
    collect_tuples,
    write_extract,
)
from wardmart.model.derived import DerivedStar
from wardmart.plans.common import REPORTING_DAY
from wardmart.plans.predictions import expected_stay_model, readmission_risk_model
from wardmart.prediction.cases import (
    ADMISSION_FEATURES,
    DISCHARGE_FEATURES,
    build_completed_stay_features,
)


def make_inpatient_encounter(
    encounter_id: int, admitted_at: str, days: int = 2, **overrides
) -> dict:
    return {
        "encounter_id": encounter_id,
        "patient_id": 1,
        "encounter_type": "Inpatient",
        "encounter_date": parse_timestamp(admitted_at),
        "discharge_date": parse_timestamp(admitted_at) + timedelta(days=days),
        **overrides,
    }


def test_expected_stay_model_beats_median_baseline(spark, data_dir, tmp_path):
    predictions = collect_tuples(
        expected_stay_model(spark, str(data_dir / "sf0.01"), str(tmp_path))
    )
    mae = sum(abs(actual - predicted) for _, actual, predicted in predictions) / len(
        predictions
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert mae == pytest.approx(metrics["mean_absolute_error"])
    assert mae <= 0.9 * metrics["baseline_error"]


def test_readmission_risk_model_meets_auc_threshold_and_is_calibrated(
    spark, data_dir, tmp_path
):
    predictions = collect_tuples(
        readmission_risk_model(spark, str(data_dir / "sf0.1"), str(tmp_path))
    )
    assert all(0 <= risk <= 1 for _, _, risk in predictions)
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["cases"] == len(predictions)
    assert metrics["area_under_roc"] >= 0.6
    assert metrics["mean_risk"] == pytest.approx(metrics["followed_share"], abs=0.03)


def test_features_do_not_leak_future_data(spark):
    def collect_features(feature_cols, *encounters):
        star = DerivedStar(
            spark, create_source_dfs(spark, encounters=list(encounters)), REPORTING_DAY
        )
        return collect_tuples(
            build_completed_stay_features(star).where("encounter_id = 2"), *feature_cols
        )

    prior_stay = make_inpatient_encounter(1, "2024-01-01")
    index_stay = make_inpatient_encounter(2, "2024-02-01")
    future_stay = make_inpatient_encounter(3, "2024-02-10", days=-12)
    extended_stay = make_inpatient_encounter(
        2, "2024-02-01", days=20, had_complication=True
    )
    assert collect_features(
        DISCHARGE_FEATURES, prior_stay, index_stay
    ) == collect_features(DISCHARGE_FEATURES, prior_stay, index_stay, future_stay)
    assert collect_features(
        ADMISSION_FEATURES, prior_stay, index_stay
    ) == collect_features(ADMISSION_FEATURES, prior_stay, extended_stay)


@pytest.mark.parametrize(
    "training",
    [[], [make_inpatient_encounter(1, "2023-01-01")]],
    ids=["no case", "one case"],
)
def test_models_score_all_rows_with_insufficient_training_data(
    spark, tmp_path, training
):
    source_dir = write_extract(
        tmp_path, {"encounters": [*training, make_inpatient_encounter(2, "2025-06-01")]}
    )
    [(_, actual_hours, predicted_hours)] = collect_tuples(
        expected_stay_model(spark, source_dir)
    )
    [(_, was_readmitted, risk)] = collect_tuples(
        readmission_risk_model(spark, source_dir)
    )
    assert actual_hours == 48 and 0 < predicted_hours < 100
    assert not was_readmitted and 0 <= risk <= 1

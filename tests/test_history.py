"""Tests for readmissions and encounter history, using hand-written stays with one edge case each."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    parse_timestamp,
    collect_multiset,
    create_source_dfs,
    collect_tuples,
)
from wardmart.model.derived import DerivedStar
from wardmart.reports import readmissions, source_questions, star_questions

# Inputs: encounter ID, patient ID, encounter type, admission time, discharge time.
# Expected: shortest readmission window, encounter sequence number, days since the last encounter.
STAYS = [
    (1, 1, "Inpatient", "01-01 08:00", "01-05 10:00", None, 1, None),
    (
        2,
        1,
        "Inpatient",
        "02-04 10:00",
        "02-06 10:00",
        30,
        2,
        34,
    ),  # exactly 30 days after discharge
    (3, 2, "Inpatient", "01-01 08:00", "01-05 10:00", None, 1, None),
    (
        4,
        2,
        "Inpatient",
        "02-04 10:01",
        "02-05 22:01",
        90,
        2,
        34,
    ),  # one minute past the 30-day window
    (5, 3, "Inpatient", "03-01 09:00", "03-03 09:00", None, 1, None),
    (6, 3, "Inpatient", "03-03 09:00", "03-04 09:00", None, 2, 2),  # a transfer
    (7, 4, "Inpatient", "04-01 00:00", "04-02 00:00", None, 1, None),
    (
        8,
        4,
        "ER",
        "04-03 10:59",
        "04-03 12:01",
        None,
        2,
        2,
    ),  # not an inpatient admission
    (9, 4, "Inpatient", "04-06 00:00", None, 7, 3, 3),  # not yet discharged
    (10, 5, "Inpatient", "05-01 00:00", "06-20 00:00", None, 1, None),
    (
        11,
        5,
        "Inpatient",
        "05-02 00:00",
        "05-03 00:00",
        None,
        2,
        1,
    ),  # nested within stay 10
    (
        12,
        5,
        "Inpatient",
        "07-01 00:00",
        "07-02 00:00",
        30,
        3,
        60,
    ),  # readmission for stay 10, not 11
    (13, 6, "Inpatient", "08-01 00:00", "08-10 00:00", None, 1, None),
    (14, 6, "Inpatient", "08-05 00:00", "08-12 00:00", None, 2, 4),  # overlaps stay 13
    (
        15,
        6,
        "Inpatient",
        "08-20 00:00",
        "08-21 00:00",
        30,
        3,
        15,
    ),  # readmission for both 13 and 14
    (
        16,
        7,
        "Inpatient",
        "09-05 00:00",
        "09-01 00:00",
        None,
        1,
        None,
    ),  # cannot be its own readmission
    (17, None, "Inpatient", "10-01 00:00", "10-02 00:00", None, None, None),
    (
        18,
        None,
        "Inpatient",
        "10-03 00:00",
        "10-04 00:00",
        None,
        None,
        None,
    ),  # null ID: may be a different patient
]


@pytest.fixture(scope="module")
def star(spark) -> DerivedStar:
    encounters = [
        {
            "encounter_id": encounter_id,
            "patient_id": patient_id,
            "provider_id": 1,
            "encounter_type": encounter_type,
            "encounter_date": parse_timestamp(f"2024-{admitted_at}"),
            "discharge_date": discharged_at
            and parse_timestamp(f"2024-{discharged_at}"),
        }
        for encounter_id, patient_id, encounter_type, admitted_at, discharged_at, *_ in STAYS
    ]
    source = create_source_dfs(
        spark,
        encounters=encounters * 2,
        providers=[{"provider_id": 1, "specialty_id": 1}],
        specialties=[
            {"specialty_id": 1, "specialty_name": "Heart", "specialty_code": "H"}
        ],
    )
    return DerivedStar(spark, source, date(2025, 1, 1))


def test_readmission_flags_sequence_numbers_and_days_since_last_encounter(star):
    flag_cols = ["is_readmission_7day", "is_readmission_30day", "is_readmission_90day"]
    actual_df = star.facts(
        "encounter_id",
        *flag_cols,
        "encounter_sequence_number",
        "days_since_last_encounter",
    )
    expected = [
        (
            encounter_id,
            *(window is not None and window <= days for days in (7, 30, 90)),
            sequence_number,
            gap_days,
        )
        for encounter_id, *_, window, sequence_number, gap_days in STAYS
    ]
    assert collect_multiset(actual_df) == collect_multiset(expected)


def test_readmission_can_pair_with_multiple_discharges(star):
    pairs_df = source_questions.readmission_pairs(star.source)
    actual = collect_multiset(pairs_df, "original_encounter_id", "readmit_encounter_id")
    assert actual == collect_multiset([(1, 2), (7, 9), (10, 12), (13, 15), (14, 15)])


def test_source_and_star_readmission_rates_use_different_definitions(star):
    assert collect_tuples(source_questions.readmission_rate(star.source)) == [
        ("Heart", 16, 5, Decimal("31.25"))
    ]
    assert collect_tuples(star_questions.readmission_rate(star)) == [
        ("Heart", 16, 3, Decimal("18.75"))
    ]


def test_stays_sharing_a_readmission_form_one_chain(star):
    chains = collect_multiset(
        readmissions.chains(star), "chain_id", "stay_count", "has_open_stay"
    )
    assert chains == collect_multiset(
        [(1, 2, False), (7, 2, True), (10, 2, False), (13, 3, False)]
    )

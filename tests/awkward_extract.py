"""Generate a small extract in which nearly every row is an edge case.

All names, record numbers and codes are synthetic, and much of the text is deliberately malformed.
Timestamps are generated at coarse intervals, so ties and gaps of exactly 7, 30 and 90 days are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import Rows

FULL_EXTRACT = date(2027, 1, 3)
DAILY_EXTRACTS = [date(2027, 1, 4), date(2027, 1, 6)]

HOT_PATIENT_ID = 7
PATIENT_IDS = [HOT_PATIENT_ID, 0, -5, 2**62, -(2**63), *range(100, 130)]
PROVIDER_IDS = [0, -9, 2**63 - 1, 51, 52, 53, 54, 55]
LATE_PROVIDER_IDS = [60, -60]
SPECIALTY_IDS = [0, -2, 3, 4]
DEPARTMENT_IDS = [0, -3, 2**40, 5]
DIAGNOSIS_CODES = [
    "E11.9",
    " e11",
    "I10",
    "i10 ",
    "ı10",
    "",
    "Z9",
    "A00..1",
    "I10",
    "UNK",
    "X99",
]
PROCEDURE_CODES = [
    "10000",
    " 69999-50",
    "70000",
    "89999",
    "00100",
    "9921",
    "7٠000",
    "10000",
    "UNK",
]
DIAGNOSIS_IDS = [-4, -2, *range(len(DIAGNOSIS_CODES) - 2)]
PROCEDURE_IDS = [-7, *range(len(PROCEDURE_CODES) - 1)]
UNMATCHED_ID = 999_999

NAMES = [
    None,
    "",
    " ",
    " Ann ",
    "ann",
    "Zoë",
    'O"Neil, Jr.\\',
    "two\r\nlines",
    "\tTab",
    "é" * 101,
]
ENCOUNTER_TYPE_VALUES = ["Inpatient"] * 9 + [
    " inPATIENT ",
    "ınpatient",
    "Inpatient\xa0",
    "IP",
    "er",
    "Outpatient",
]
STATUSES = ["Paid"] * 4 + [
    " paid",
    "PROCESSING ",
    "Proceſſing",
    "Denied",
    "Pending",
    "",
    None,
]
AMOUNTS = [
    "0.00",
    "0.01",
    "-0.01",
    "1.00",
    "1.01",
    "-10.07",
    "333.35",
    "9999999999.99",
    None,
]
FLAGS = [True, False, None]

# Near the boundaries of the calendar, reporting years and stored ranges, and near a DST transition.
BASE_TIMESTAMPS = [
    datetime(2014, 12, 22),
    datetime(2019, 12, 27),
    datetime(2022, 12, 22),
    datetime(2024, 2, 29, 2, 30),
    datetime(2024, 6, 22),
    datetime(2025, 12, 22),
    datetime(2025, 12, 22),
    datetime(2034, 12, 22),
]
ADDED_DATES = [date(2016, 1, 1), date(2021, 12, 31), date(2022, 1, 1), None]
PAYMENT_DATES = [
    None,
    date(2020, 1, 31),
    date(2024, 3, 1),
    date(2026, 2, 28),
    date(2027, 1, 1),
]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1961, 1, 8),
    date(1991, 2, 28),
    date(2000, 2, 29),
    date(2009, 1, 7),
    date(2009, 1, 8),
    date(2027, 1, 7),
    date(2027, 1, 8),
]


def generate_edge_case_tables(seed: int = 0, visits: int = 500) -> dict[str, Rows]:
    """Generate all source tables. The rows satisfy the source's data contract but no other constraints."""
    generator = _RowGenerator(seed)
    encounter_ids = [
        encounter_id for encounter_id in range(-20, visits - 19) if encounter_id != -1
    ]
    all_encounter_ids = [*encounter_ids, *range(2**40, 2**40 + visits // 20)]
    # Skew the data: one encounter accounts for about a third of all diagnoses, procedures and bills.
    parent_ids = [
        *all_encounter_ids,
        *[encounter_ids[0]] * (visits // 2),
        *[UNMATCHED_ID] * 5,
    ]
    tables = {
        "patients": [
            generator.patient(change_id) for change_id in generator.shuffled(120)
        ],
        "provider_changes": [
            generator.provider_change(change_id) for change_id in generator.shuffled(40)
        ],
        "encounters": [
            generator.encounter(encounter_id) for encounter_id in encounter_ids
        ],
        "encounter_diagnoses": [
            generator.diagnosis(parent_ids) for _ in range(3 * visits)
        ],
        "encounter_procedures": [
            generator.line(line_id, parent_ids) for line_id in range(3 * visits)
        ],
        "billing": [
            generator.bill(billing_id, parent_ids) for billing_id in range(2 * visits)
        ],
    }
    tables["encounters"][0]["encounter_date"] = BASE_TIMESTAMPS[-2]
    tables["encounter_changes"] = [
        generator.encounter_change(change_id, tables["encounters"], all_encounter_ids)
        for change_id in generator.shuffled(visits // 3)
    ]
    tables = {
        **generator.lists(),
        **{name: generator.with_repeats(rows) for name, rows in tables.items()},
    }
    change_feeds = {
        "organization_changes": [generator.organization() for _ in range(12)],
        "late_diagnoses": [generator.diagnosis(parent_ids) for _ in range(visits // 3)],
        "late_procedures": [
            generator.line(generator.pick(range(-30, 60)), parent_ids)
            for _ in range(visits // 3)
        ],
        "late_billing": [
            generator.bill(2 * visits + generator.pick(range(-60, 30)), parent_ids)
            for _ in range(visits // 3)
        ],
    }
    return tables | {
        name: generator.as_feed(rows) for name, rows in change_feeds.items()
    }


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def shuffled(self, count: int) -> list[int]:
        return self.random.sample(range(count), count)

    def with_repeats(self, rows: Rows) -> Rows:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def as_feed(self, rows: Rows) -> Rows:
        cdc_metadata = [
            {"change_id": change_id, "extract_date": self.pick(DAILY_EXTRACTS)}
            for change_id in range(len(rows))
        ]
        return self.with_repeats(
            [row | metadata for row, metadata in zip(rows, cdc_metadata)]
        )

    def organization(self) -> dict:
        """Generate a change to a specialty, a department, both or neither. ``UNMATCHED_ID`` arrives via this feed."""
        return {
            "specialty_id": self.pick(
                [None, SPECIALTY_IDS[0], SPECIALTY_IDS[2], UNMATCHED_ID]
            ),
            "department_id": self.pick([None, *DEPARTMENT_IDS[:2], UNMATCHED_ID]),
            "member_name": self.pick(["Heart", "heart", "A", "A "]),
            "member_code": " c",
            "capacity": self.pick([None, 3]),
            "is_surgical": self.pick([None, False]),
        }

    def pointer(self, valid_ids: list[int]) -> int | None:
        return self.pick([*valid_ids, *valid_ids, None, UNMATCHED_ID])

    def moment(self) -> datetime:
        jitter = timedelta(microseconds=self.pick([0, 0, 0, 0, 1, -1]))
        return (
            self.pick(BASE_TIMESTAMPS)
            + timedelta(days=5 * self.random.randrange(22))
            + jitter
        )

    def day(self) -> date:
        return self.pick(BASE_TIMESTAMPS[:4]).date() + timedelta(
            days=5 * self.random.randrange(3)
        )

    def amount(self) -> Decimal | None:
        raw_amount = self.pick(AMOUNTS)
        return None if raw_amount is None else Decimal(raw_amount)

    def lists(self) -> dict[str, Rows]:
        specialty_names = ["Heart", "Heart", "heart", "Unknown Specialty"]
        return {
            "specialties": [
                {"specialty_id": id_, "specialty_name": name, "specialty_code": " c"}
                for id_, name in zip(SPECIALTY_IDS, specialty_names)
            ],
            "departments": [
                {"department_id": id_, "department_name": name, "capacity": capacity}
                for id_, name, capacity in zip(DEPARTMENT_IDS, "AABC", [3, 0, None, 7])
            ],
            "diagnosis_codes": [
                {
                    "diagnosis_id": id_,
                    "icd10_code": code,
                    "icd10_description": "Unknown Diagnosis",
                    "added_date": ADDED_DATES[id_ % 4],
                }
                for id_, code in zip(DIAGNOSIS_IDS, DIAGNOSIS_CODES)
            ],
            "procedure_codes": [
                {
                    "procedure_id": id_,
                    "cpt_code": code,
                    "cpt_description": "Unknown Procedure",
                    "added_date": ADDED_DATES[id_ % 4],
                    "relative_value_units": self.pick([None, Decimal("1.25")]),
                }
                for id_, code in zip(PROCEDURE_IDS, PROCEDURE_CODES)
            ],
            "providers": [self.provider(provider_id) for provider_id in PROVIDER_IDS],
        }

    def provider(self, provider_id: int) -> dict:
        return {
            "provider_id": provider_id,
            "first_name": self.pick(NAMES),
            "last_name": self.pick(NAMES),
            "credential": self.pick([None, "", " md ", "RN", "straße"]),
            "npi": self.pick([None, "0" * 10, "0" * 11]),
            "specialty_id": self.pointer(SPECIALTY_IDS),
            "department_id": self.pointer(DEPARTMENT_IDS[:1]),
            "is_active": self.pick(FLAGS),
        }

    def provider_change(self, change_id: int) -> dict:
        return self.provider(self.pick(PROVIDER_IDS[:5] + LATE_PROVIDER_IDS)) | {
            "change_id": change_id,
            "effective_date": self.pick(
                [self.day()] * 6 + [date(1900, 1, 1), date(1899, 1, 1)]
            ),
            "extract_date": self.pick(DAILY_EXTRACTS),
        }

    def patient(self, change_id: int) -> dict:
        patient_id = self.pick(PATIENT_IDS + [HOT_PATIENT_ID] * 15)
        # Each patient has only two possible sets of attributes, so many versions are no-op updates.
        pick_attribute = Random(f"{patient_id} {self.pick('ab')}").choice
        return {
            "patient_id": patient_id,
            "mrn": pick_attribute(
                [None, "", "UNKNOWN", "r1 ", "R" * 21, *(f"R{n}" for n in range(20))]
            ),
            "first_name": pick_attribute(NAMES),
            "last_name": pick_attribute(NAMES),
            "date_of_birth": pick_attribute(BIRTH_DATES),
            "gender": pick_attribute([None, "", "M", " f", "o", "U", "Female"]),
            "is_test_patient": pick_attribute(FLAGS),
            "change_id": change_id,
            "effective_date": self.day(),
            "extract_date": self.pick([FULL_EXTRACT, *DAILY_EXTRACTS]),
        }

    def encounter(self, encounter_id: int) -> dict:
        admitted_at = self.moment()
        stay_days = self.pick(
            [None, -35, -5, -0.005, 0, 0.005, 0.5, 3, 3, 5, 5, 10, 40, 400]
        )
        return {
            "encounter_id": encounter_id,
            "patient_id": self.pointer(PATIENT_IDS + [HOT_PATIENT_ID] * 18),
            "provider_id": self.pointer(PROVIDER_IDS[:-2] + LATE_PROVIDER_IDS),
            "department_id": self.pointer(DEPARTMENT_IDS),
            "encounter_type": self.pick([*ENCOUNTER_TYPE_VALUES, None]),
            "encounter_date": self.pick([admitted_at] * 20 + [None]),
            "discharge_date": (
                None if stay_days is None else admitted_at + timedelta(days=stay_days)
            ),
            "wait_time_minutes": self.pick([None, -3, 0, 2**31 - 1]),
            "is_planned_readmission": self.pick(FLAGS),
            "had_complication": self.pick(FLAGS),
        }

    def encounter_change(
        self, change_id: int, encounters: Rows, all_encounter_ids: list[int]
    ) -> dict:
        existing_row = self.pick(encounters[:60])
        updated_column = self.pick(list(existing_row))
        new_row = self.pick(
            [
                existing_row,
                existing_row
                | {
                    updated_column: self.encounter(existing_row["encounter_id"])[
                        updated_column
                    ]
                },
                self.encounter(existing_row["encounter_id"]),
                self.encounter(self.pick(all_encounter_ids[-30:])),
            ]
        )
        return new_row | {
            "change_id": change_id,
            "is_deleted": self.random.random() < 0.2,
            "extract_date": self.pick(DAILY_EXTRACTS),
        }

    def diagnosis(self, encounter_ids: list[int]) -> dict:
        return {
            "encounter_id": self.pick(encounter_ids),
            "diagnosis_id": self.pointer(DIAGNOSIS_IDS),
            "diagnosis_sequence": self.pick([None, -1, 0, 1, 1, 1, 2, 2, 99]),
            "present_on_admission": self.pick([None, "", "Y", " n", "u", "W", "yes"]),
        }

    def line(self, line_id: int, encounter_ids: list[int]) -> dict:
        return {
            "line_id": line_id,
            "encounter_id": self.pick(encounter_ids),
            "procedure_id": self.pointer(PROCEDURE_IDS),
            "procedure_date": self.pick(
                [None, date(1899, 12, 31), date(1900, 1, 1), self.day()]
            ),
            "procedure_quantity": self.pick([None, 0, 1, -2]),
            "procedure_modifier": self.pick([None, "-50", "m" * 11]),
            "procedure_charge": self.pick([None, Decimal("-1.50")]),
            "performing_provider_id": self.pointer(PROVIDER_IDS + LATE_PROVIDER_IDS),
        }

    def bill(self, billing_id: int, encounter_ids: list[int]) -> dict:
        return {
            "billing_id": billing_id,
            "encounter_id": self.pick([self.pick(encounter_ids)] * 30 + [None]),
            "claim_amount": self.amount(),
            "allowed_amount": self.amount(),
            "patient_responsibility": self.amount(),
            "insurance_payment": self.amount(),
            "claim_status": self.pick(STATUSES),
            "claim_date": self.pick([None, self.moment().date()]),
            "payment_date": PAYMENT_DATES[billing_id % 5],
        }

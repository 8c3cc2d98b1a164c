"""Documented source system codes and default classification rules."""

from __future__ import annotations

# Encounter types as (name, code, category, is_admission). A type's surrogate key is its 1-based
# position in this list.
ENCOUNTER_TYPES = (
    ("Inpatient", "IP", "Acute", True),
    ("Outpatient", "OP", "Ambulatory", False),
    ("ER", "ER", "Emergency", False),
    ("Telehealth", "TH", "Virtual", False),
)
ENCOUNTER_TYPE_KEYS = {
    name: key for key, (name, *_) in enumerate(ENCOUNTER_TYPES, start=1)
}
INPATIENT_KEY = ENCOUNTER_TYPE_KEYS["Inpatient"]

# Claim statuses, and the subset whose amounts count as revenue.
CLAIM_STATUSES = ("Paid", "Pending", "Denied", "Processing")
REVENUE_STATUSES = ("Paid", "Processing")

# Gender codes with their labels.
GENDERS = {"M": "Male", "F": "Female", "O": "Other", "U": "Unknown"}

# Professional credentials.
CREDENTIALS = ("MD", "DO", "NP", "PA", "RN")

# Present-on-admission indicators, highest precedence first for resolving conflicting rows.
ADMISSION_INDICATORS = ("Y", "N", "U", "W")

# Age groups as (minimum age, label).
AGE_GROUPS = ((0, "0-17"), (18, "18-35"), (36, "36-50"), (51, "51-65"), (66, "66+"))

# Days after a discharge within which the next admission counts as a readmission.
READMISSION_WINDOWS = (7, 30, 90)
READMISSION_DAYS = 30

# The fiscal year starts in July. Holidays are given as (month, day).
FISCAL_START_MONTH = 7
HOLIDAYS = ((1, 1), (12, 25))

# Categories by inclusive ranges of a diagnosis code's first three characters.
DIAGNOSIS_CATEGORIES = (
    ("A00", "H99", "Group 1"),
    ("I00", "P99", "Group 2"),
    ("Q00", "X99", "Group 3"),
)

# Categories by inclusive ranges of five-digit procedure codes.
PROCEDURE_CATEGORIES = (
    ("10000", "69999", "Surgery"),
    ("70000", "79999", "Radiology"),
    ("80000", "89999", "Lab"),
)

"""Length-of-stay and readmission risk models trained on historical inpatient stays."""

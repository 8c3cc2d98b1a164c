FROM (VALUES
    ('dim_date', 7306),
    ('dim_encounter_type', 5),
    ('dim_patient', (SELECT count(DISTINCT patient_id) + 1 FROM patients)),
    ('dim_provider', (SELECT count(DISTINCT provider_id) + 1 FROM providers)),
    ('dim_specialty', (SELECT count(DISTINCT specialty_id) + 1 FROM specialties)),
    ('dim_department', (SELECT count(DISTINCT department_id) + 1 FROM departments)),
    ('dim_diagnosis', (SELECT count(DISTINCT diagnosis_id) + 1 FROM diagnosis_codes)),
    ('dim_procedure', (SELECT count(DISTINCT procedure_id) + 1 FROM procedure_codes)),
    ('fact_encounters', (SELECT count(*) FROM facts)),
    ('bridge_encounter_diagnoses', (SELECT count(*) FROM diagnosis_links)),
    ('bridge_encounter_procedures', (SELECT count(*) FROM procedure_links)),
    ('fact_encounters_monthly_summary', (SELECT count(*) FROM monthly_summary))
) counts (table_name, row_count)

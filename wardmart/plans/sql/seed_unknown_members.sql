SELECT table_name, 1::BIGINT AS unknown_count, member_count, unknown_label
FROM (VALUES
    ('dim_date', 7305, 'Unknown'),
    ('dim_encounter_type', 4, 'Unknown'),
    ('dim_patient', (SELECT count(DISTINCT patient_id) FROM patients), 'Unknown Patient'),
    ('dim_provider', (SELECT count(DISTINCT provider_id) FROM providers), 'Unknown Provider'),
    ('dim_specialty', (SELECT count(DISTINCT specialty_id) FROM specialties), 'Unknown Specialty'),
    ('dim_department', (SELECT count(DISTINCT department_id) FROM departments), 'Unknown Department'),
    ('dim_diagnosis', (SELECT count(DISTINCT diagnosis_id) FROM diagnosis_codes), 'Unknown Diagnosis'),
    ('dim_procedure', (SELECT count(DISTINCT procedure_id) FROM procedure_codes), 'Unknown Procedure')
) dimensions (table_name, member_count, unknown_label)

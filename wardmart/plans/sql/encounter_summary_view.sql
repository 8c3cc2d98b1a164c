SELECT encounter_id AS encounter_key, encounter_id, encounter_date, discharge_date,
       calendar_date, year, quarter, month, month_name, week(calendar_date)::INT AS week_of_year,
       if(on_calendar, dayname(calendar_date), 'Unknown') AS day_name, isodow(calendar_date) > 5 AS is_weekend,
       year + (month >= 7)::INT AS fiscal_year, if(on_calendar, (quarter + 1) % 4 + 1, 1) AS fiscal_quarter,
       patient_id AS patient_key, patient_id, mrn, pa.full_name AS patient_name, age, age_group,
       gender, gender_description,
       provider_id AS provider_key, provider_id, pr.full_name AS provider_name, credential, npi,
       f.specialty_id AS specialty_key, f.specialty_name, specialty_code, specialty_category,
       f.department_id AS department_key, f.department_name, department_type, floor,
       encounter_type, encounter_type_category, encounter_type = 'Inpatient' AS is_admission,
       diagnosis_count, procedure_count, claim_amount, allowed_amount, patient_responsibility,
       insurance_payment, claim_status, length_of_stay_hours, length_of_stay_days,
       is_readmission_30day, is_readmission_7day, days_since_last_encounter,
       encounter_sequence_number::BIGINT AS encounter_sequence_number,
       (encounter_sequence_number = 1) IS TRUE AS is_first_visit,
       (((allowed_amount::DECIMAL(22, 2) * 10000000)::HUGEINT // nullif(claim_amount * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(22, 2) AS allowed_rate_pct,
       ((allowed_amount * 1000)::BIGINT // nullif(diagnosis_count, 0) * 0.001)::DECIMAL(12, 2) AS allowed_per_diagnosis,
       ((allowed_amount * 1000)::BIGINT // nullif(procedure_count, 0) * 0.001)::DECIMAL(12, 2) AS allowed_per_procedure,
       1 AS etl_batch_id, TIMESTAMP '2027-01-07' AS etl_loaded_date
FROM facts f JOIN patient_members pa USING (patient_id) JOIN provider_members pr USING (provider_id)
JOIN visit_types USING (encounter_type)

SELECT row_number() OVER (ORDER BY encounter_id) AS encounter_key, encounter_id, date_key,
       patient_id, provider_id, specialty_id, department_id, diagnosis_count, procedure_count,
       claim_amount, allowed_amount, length_of_stay_hours, encounter_sequence_number, is_readmission_30day
FROM facts

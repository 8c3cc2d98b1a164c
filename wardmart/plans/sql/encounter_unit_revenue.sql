SELECT encounter_id, encounter_date, discharge_date, patient_id, provider_id, npi,
       f.specialty_name, specialty_code, specialty_category, f.department_name, department_type, floor,
       diagnosis_count, procedure_count, claim_amount, allowed_amount,
       (((allowed_amount::DECIMAL(22, 2) * 10000000)::HUGEINT // nullif(claim_amount * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(22, 2) AS allowed_rate_pct,
       ((allowed_amount * 1000)::BIGINT // nullif(diagnosis_count, 0) * 0.001)::DECIMAL(12, 2) AS allowed_per_diagnosis,
       ((allowed_amount * 1000)::BIGINT // nullif(procedure_count, 0) * 0.001)::DECIMAL(12, 2) AS allowed_per_procedure
FROM facts f JOIN provider_members USING (provider_id)

SELECT year, quarter, month, month_name, specialty_name, department_name, encounter_type, claim_status,
       count(*) AS encounter_count, count(DISTINCT patient_id) AS unique_patients,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       sum(patient_responsibility)::DECIMAL(22, 2) AS total_patient_responsibility,
       sum(insurance_payment)::DECIMAL(22, 2) AS total_insurance_payment,
       ((total_claimed * 10000000)::BIGINT // nullif(count(*), 0) * 0.0000001)::DECIMAL(16, 6) AS avg_claim_amount,
       ((total_allowed * 10000000)::BIGINT // nullif(count(*), 0) * 0.0000001)::DECIMAL(16, 6) AS avg_allowed_amount,
       (((total_allowed * 10000000)::HUGEINT // nullif(total_claimed * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(22, 2) AS allowed_rate_pct,
       ((total_allowed * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS revenue_per_encounter,
       ((total_allowed * 1000)::BIGINT // nullif(unique_patients, 0) * 0.001)::DECIMAL(22, 2) AS revenue_per_patient
FROM facts GROUP BY 1, 2, 3, 4, 5, 6, 7, 8

SELECT specialty_name, month_key, count(*) AS encounter_count, sum(diagnosis_count)::BIGINT AS total_diagnoses,
       ((total_diagnoses * 100000)::BIGINT // nullif(count(*), 0) * 0.00001)::DECIMAL(14, 4) AS avg_diagnosis_count
FROM facts GROUP BY 1, 2

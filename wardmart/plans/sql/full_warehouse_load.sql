SELECT month_key, count(*) AS fact_rows,
       sum(diagnosis_count)::BIGINT AS diagnosis_links, sum(procedure_count)::BIGINT AS procedure_links,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       count(*) FILTER (patient_id = -1) AS unknown_patient_rows,
       count(*) FILTER (provider_id = -1) AS unknown_provider_rows,
       count(*) FILTER (is_readmission_30day) AS readmissions,
       count(*) FILTER (on_calendar) AS summary_encounters
FROM facts GROUP BY 1

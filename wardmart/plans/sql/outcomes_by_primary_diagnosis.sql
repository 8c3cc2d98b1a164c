SELECT coalesce(p.diagnosis_id, -1) AS diagnosis_id, coalesce(p.icd10_code, 'UNK') AS icd10_code,
       count(*) AS discharges, count(*) FILTER (is_readmission_30day) AS readmissions,
       ((readmissions * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2) AS readmission_rate_pct,
       ((sum(length_of_stay_days) * 1000)::BIGINT // nullif(count(discharge_date), 0) * 0.001)::DECIMAL(10, 2)
           AS avg_length_of_stay_days,
       sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM discharges
LEFT JOIN (SELECT encounter_id, min(diagnosis_id) AS diagnosis_id, arg_min(icd10_code, diagnosis_id) AS icd10_code
           FROM diagnosis_links WHERE diagnosis_sequence = 1 AND diagnosis_id != -1 GROUP BY 1) p
USING (encounter_id)
GROUP BY 1, 2

SELECT year, count(*) AS encounter_count, count(*) FILTER (isodow(calendar_date) > 5) AS weekend_encounters,
       count(discharge_date) FILTER (encounter_type = 'Inpatient') AS total_discharges,
       count(discharge_date) FILTER (is_readmission_30day) AS readmissions_30day,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM facts GROUP BY 1

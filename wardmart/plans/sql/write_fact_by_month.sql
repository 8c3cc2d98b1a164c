SELECT month_key, count(*) AS row_count, count(DISTINCT encounter_id) AS distinct_encounters,
       min(encounter_date) AS first_admission, max(encounter_date) AS last_admission,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM facts GROUP BY 1

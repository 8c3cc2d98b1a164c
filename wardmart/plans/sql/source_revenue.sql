SELECT specialty_name, strftime(encounter_date, '%Y-%m') AS month,
       count(DISTINCT encounter_id) AS encounter_count,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       ((total_allowed * 1000)::BIGINT // nullif(count(allowed_amount), 0) * 0.001)::DECIMAL(12, 2)
           AS avg_allowed_per_encounter,
       (((total_allowed * 10000000)::HUGEINT // nullif(total_claimed * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(22, 2) AS allowed_rate_pct
FROM visits JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
JOIN bills USING (encounter_id)
WHERE year(encounter_date) = 2020 AND status IN ('Paid', 'Processing')
GROUP BY 1, 2

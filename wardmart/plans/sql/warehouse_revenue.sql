SELECT specialty_name, year, month, month_name, count(*) AS encounter_count,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       ((total_allowed * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS avg_allowed_per_encounter,
       (((total_allowed * 10000000)::HUGEINT // nullif(total_claimed * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(22, 2) AS allowed_rate_pct
FROM facts WHERE year = 2026 AND claim_status IN ('Paid', 'Processing') GROUP BY 1, 2, 3, 4

SELECT year, quarter, specialty_name, count(*) AS encounter_count,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       ((total_allowed * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS avg_allowed_amount,
       (((total_allowed * 10000000)::HUGEINT // nullif(total_claimed * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(22, 2) AS allowed_rate_pct,
       count(*) FILTER (is_readmission_30day) AS readmission_count,
       ((readmission_count * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2) AS readmission_rate
FROM facts WHERE on_calendar GROUP BY 1, 2, 3

SELECT year, quarter, month, month_name, specialty_name, department_name, encounter_type,
       count(*) AS total_discharges,
       count(*) FILTER (is_readmission_7day) AS readmissions_7day,
       count(*) FILTER (is_readmission_30day) AS readmissions_30day,
       count(*) FILTER (is_readmission_90day) AS readmissions_90day,
       ((readmissions_7day * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2)
           AS readmission_rate_7day_pct,
       ((readmissions_30day * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2)
           AS readmission_rate_30day_pct,
       ((readmissions_90day * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2)
           AS readmission_rate_90day_pct,
       ((sum(days_since_last_encounter) * 100000)::BIGINT // nullif(count(days_since_last_encounter), 0) * 0.00001)::DECIMAL(14, 4)
           AS avg_days_between_encounters
FROM discharges GROUP BY 1, 2, 3, 4, 5, 6, 7

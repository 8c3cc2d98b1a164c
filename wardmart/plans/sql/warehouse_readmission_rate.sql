SELECT specialty_name, count(*) AS total_inpatient_discharges,
       count(*) FILTER (is_readmission_30day) AS readmissions_30day,
       ((readmissions_30day * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2) AS readmission_rate_pct
FROM discharges GROUP BY 1

SELECT specialty_name, count(*) AS total_discharges,
       count(*) FILTER (encounter_id IN (SELECT earlier_id FROM readmission_links)) AS readmissions,
       ((count(*) FILTER (encounter_id IN (SELECT earlier_id FROM readmission_links)) * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2)
           AS readmission_rate_pct
FROM visits JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
WHERE visit_type = 'Inpatient' AND discharge_date IS NOT NULL
GROUP BY 1

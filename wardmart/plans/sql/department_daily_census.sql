WITH days AS (
    SELECT department_id, capacity,
           unnest(range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY)) AS midnight
    FROM (FROM departments UNION ALL BY NAME SELECT -1 AS department_id)
)
SELECT d.department_id, midnight::DATE AS census_date, count(encounter_id) AS census, d.capacity,
       ((census * 100000)::BIGINT // nullif(d.capacity, 0)::BIGINT * 0.001)::DECIMAL(22, 2) AS occupancy_pct
FROM days d
LEFT JOIN (FROM facts WHERE encounter_type = 'Inpatient') f
  ON f.department_id = d.department_id AND encounter_date <= midnight
 AND coalesce(discharge_date, TIMESTAMP '9999-12-31') > midnight
GROUP BY 1, 2, 4

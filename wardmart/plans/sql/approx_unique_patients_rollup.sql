-- approx_patients is the exact number here, which the job estimates.
SELECT specialty_name, ['quarter', 'year', 'total'][grouping(year) + grouping(quarter) + 1] AS level,
       year, quarter, count(*) AS encounter_count, count(DISTINCT patient_id) AS approx_patients
FROM facts WHERE on_calendar GROUP BY specialty_name, ROLLUP (year, quarter)

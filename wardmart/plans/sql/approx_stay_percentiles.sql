-- The exact columns, without the three estimates.
SELECT department_id, encounter_type, count(*) AS stay_count,
       min(length_of_stay_hours) AS min_hours, max(length_of_stay_hours) AS max_hours
FROM facts WHERE discharge_date >= encounter_date GROUP BY 1, 2

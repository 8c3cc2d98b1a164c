SELECT specialty_name, year, month, month_name, encounter_type,
       count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM facts WHERE year = 2026 GROUP BY ALL

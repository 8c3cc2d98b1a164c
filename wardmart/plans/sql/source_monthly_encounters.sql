SELECT specialty_name, strftime(encounter_date, '%Y-%m') AS month,
       if(visit_type = 'Unknown', v.encounter_type, visit_type) AS encounter_type,
       count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM visits v JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
WHERE year(encounter_date) = 2020
GROUP BY 1, 2, 3

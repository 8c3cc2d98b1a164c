SELECT encounter_id, date_key,
       CASE WHEN discharge_date IS NULL OR discharge_date::DATE = encounter_date::DATE THEN NULL
            WHEN year(discharge_date) BETWEEN 2015 AND 2034 THEN strftime(discharge_date, '%Y%m%d')::INT
            ELSE -1 END AS discharge_date_key,
       patient_id, provider_id, specialty_id, department_id, encounter_type
FROM facts

SELECT age_group, gender_description, encounter_type, count(*) AS encounter_count,
       count(DISTINCT patient_id) AS unique_patients, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       ((sum(length_of_stay_days) * 1000)::BIGINT // nullif(count(discharge_date), 0) * 0.001)::DECIMAL(10, 2)
           AS avg_length_of_stay_days
FROM facts JOIN patient_members USING (patient_id) GROUP BY 1, 2, 3

SELECT date_key, diagnosis_id, icd10_code, count(DISTINCT encounter_id) AS encounter_count,
       count(DISTINCT encounter_id) FILTER (diagnosis_sequence = 1) AS primary_count
FROM admissions JOIN diagnosis_links USING (encounter_id) GROUP BY 1, 2, 3

SELECT icd10_code, icd10_description, cpt_code, cpt_description, count(DISTINCT encounter_id) AS encounter_count
FROM diagnosis_links JOIN procedure_links USING (encounter_id)
WHERE diagnosis_sequence = 1
GROUP BY 1, 2, 3, 4 ORDER BY 5 DESC, 1, 2, 3, 4 LIMIT 20

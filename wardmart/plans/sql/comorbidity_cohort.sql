SELECT encounter_id, patient_id AS source_patient_id, encounter_date,
       count(DISTINCT diagnosis_id)::INT AS matching_diagnoses, bool_or(diagnosis_sequence = 1) AS is_primary
FROM admissions
JOIN (SELECT *, translate(trim(icd10_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')[:3] AS stem
      FROM diagnosis_links) USING (encounter_id)
WHERE stem IN ('E11', 'I10') GROUP BY 1, 2, 3 HAVING count(DISTINCT stem) = 2

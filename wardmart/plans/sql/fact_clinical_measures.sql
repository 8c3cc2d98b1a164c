WITH chosen AS (
    FROM diagnosis_links
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id, diagnosis_sequence ORDER BY diagnosis_id = -1, diagnosis_id) = 1
)
SELECT f.encounter_id, diagnosis_count, procedure_count, one.diagnosis_id AS primary_diagnosis_id,
       two.diagnosis_id AS secondary_diagnosis_id, one.icd10_code AS primary_icd10_code
FROM facts f
LEFT JOIN chosen one ON one.encounter_id = f.encounter_id AND one.diagnosis_sequence = 1
LEFT JOIN chosen two ON two.encounter_id = f.encounter_id AND two.diagnosis_sequence = 2

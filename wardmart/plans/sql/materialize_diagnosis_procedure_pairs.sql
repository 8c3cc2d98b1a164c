SELECT encounter_id, diagnosis_id, diagnosis_sequence, line_id, procedure_id
FROM diagnosis_links JOIN procedure_links USING (encounter_id)

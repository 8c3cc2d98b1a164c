SELECT encounter_id, n.patient_id,
       o.encounter_sequence_number AS old_sequence_number, n.encounter_sequence_number AS new_sequence_number,
       o.previous_encounter_id AS old_previous_encounter_id, n.previous_encounter_id AS new_previous_encounter_id,
       o.is_readmission_30day AS old_is_readmission_30day, n.is_readmission_30day AS new_is_readmission_30day
FROM facts o JOIN final_facts n USING (encounter_id)
WHERE encounter_id NOT IN (SELECT encounter_id FROM encounter_changes)
  AND (old_sequence_number IS DISTINCT FROM new_sequence_number
       OR old_previous_encounter_id IS DISTINCT FROM new_previous_encounter_id
       OR old_is_readmission_30day != new_is_readmission_30day)

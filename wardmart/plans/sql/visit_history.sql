SELECT encounter_id, patient_id, encounter_sequence_number,
       (encounter_sequence_number = 1) IS TRUE AS is_first_visit, previous_encounter_id, days_since_last_encounter
FROM admissions

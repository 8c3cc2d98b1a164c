SELECT encounter_id, patient_id AS source_patient_id, encounter_date, discharge_date, month_key,
       procedure_links, days_since_last_encounter
FROM final_facts

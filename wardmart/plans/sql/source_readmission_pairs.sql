SELECT earlier_id AS original_encounter_id, later_id AS readmit_encounter_id, patient_id, specialty_id,
       discharge_date AS original_discharge, readmit_date,
       (readmit_date::DATE - discharge_date::DATE)::INT AS days_to_readmit
FROM readmission_links JOIN providers USING (provider_id)

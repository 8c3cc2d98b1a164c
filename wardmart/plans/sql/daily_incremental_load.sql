SELECT encounter_id, encounter_date,
       if(f.patient_id IN (SELECT patient_id FROM patients), f.patient_id, -1) AS patient_id,
       if(f.provider_id IN (SELECT provider_id FROM provider_states), f.provider_id, -1) AS provider_id,
       allowed_amount, procedure_links, encounter_sequence_number, is_readmission_30day
FROM final_facts f

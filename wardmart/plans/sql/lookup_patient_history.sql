SELECT lookup, encounter_id, patient_id AS source_patient_id, encounter_date, discharge_date,
       encounter_sequence_number, days_since_last_encounter, allowed_amount
FROM (SELECT 'patient' AS lookup, * FROM final_facts
      WHERE patient_id IN (SELECT patient_id FROM patients WHERE extract_date = DATE '2027-01-06')
      UNION ALL
      SELECT 'encounter', * FROM final_facts
      WHERE encounter_id IN (SELECT encounter_id FROM encounter_changes WHERE extract_date = DATE '2027-01-06'))

SELECT encounter_id, source_patient_id, encounter_date, discharge_date, specialty_name, department_name,
       is_planned_readmission IS TRUE AS is_planned_readmission, allowed_amount
FROM facts WHERE encounter_id IN (SELECT later_id FROM readmission_links WHERE joins_facts)

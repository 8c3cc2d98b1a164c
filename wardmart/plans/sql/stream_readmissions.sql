SELECT later_id AS encounter_id, patient_id, readmit_date AS encounter_date,
       earlier_id AS prior_encounter_id, discharge_date AS prior_discharge,
       (readmit_date::DATE - discharge_date::DATE)::INT AS days_to_readmit
FROM readmission_links WHERE joins_facts
QUALIFY row_number() OVER (PARTITION BY later_id ORDER BY discharge_date DESC, earlier_id) = 1

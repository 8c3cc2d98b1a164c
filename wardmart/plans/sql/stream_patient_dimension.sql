-- Without the surrogate key, which depends on the order of arrival.
SELECT patient_id, change_id, p.mrn, p.first_name, p.last_name, p.date_of_birth, m.gender
FROM current_patients p JOIN patient_members m USING (patient_id)

SELECT mrn, count(*) AS patient_count, min(patient_id) AS first_patient_id, max(patient_id) AS last_patient_id
FROM current_patients WHERE mrn != 'UNKNOWN' GROUP BY mrn HAVING count(*) > 1

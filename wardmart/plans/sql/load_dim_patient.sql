SELECT if(patient_id = -1, -1, row_number() OVER (ORDER BY patient_id = -1, patient_id)) AS patient_key, *
FROM patient_members

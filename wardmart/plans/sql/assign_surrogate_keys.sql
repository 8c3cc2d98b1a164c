SELECT patient_id, first_extract, rank() OVER (ORDER BY first_extract) - 1 AS keys_before,
       row_number() OVER (ORDER BY first_extract, patient_id) AS first_key, first_key AS patient_key
FROM (SELECT patient_id, min(extract_date) AS first_extract FROM patients GROUP BY 1)

WITH starting AS (
    FROM patients WHERE extract_date <= DATE '2027-01-03'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY change_id DESC) = 1
)
SELECT n.patient_id, n.change_id, n.mrn, n.first_name, n.last_name, n.date_of_birth, n.gender, n.is_test_patient,
       CASE WHEN o.patient_id IS NULL THEN 'inserted'
            WHEN o.mrn IS NOT DISTINCT FROM n.mrn
             AND o.first_name IS NOT DISTINCT FROM n.first_name
             AND o.last_name IS NOT DISTINCT FROM n.last_name
             AND o.date_of_birth IS NOT DISTINCT FROM n.date_of_birth
             AND o.gender IS NOT DISTINCT FROM n.gender
             AND o.is_test_patient IS NOT DISTINCT FROM n.is_test_patient THEN 'unchanged'
            ELSE 'updated' END AS action,
       if(o.patient_id IS NULL, NULL, row_number() OVER arrival) AS key_before,
       row_number() OVER arrival AS key_after
FROM current_patients n LEFT JOIN starting o ON o.patient_id = n.patient_id
JOIN (SELECT patient_id, greatest(min(extract_date), DATE '2027-01-03') AS loaded FROM patients GROUP BY 1) a
  ON a.patient_id = n.patient_id
WINDOW arrival AS (ORDER BY loaded, n.patient_id)

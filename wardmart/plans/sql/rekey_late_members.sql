WITH late AS (
    SELECT 'patient' AS dimension, patient_id AS member_id, min(extract_date) AS arrived_on
    FROM patients GROUP BY 2 HAVING arrived_on > DATE '2027-01-03'
    UNION ALL
    SELECT 'provider', provider_id, min(extract_date) FROM provider_changes
    WHERE provider_id NOT IN (SELECT provider_id FROM providers) GROUP BY 2
), named AS (
    SELECT encounter_id, month_key, unnest(['patient', 'provider']) AS dimension,
           unnest([patient_id, provider_id]) AS member_id
    FROM admissions
)
SELECT encounter_id, dimension, member_id, arrived_on, month_key
FROM named JOIN late USING (dimension, member_id)

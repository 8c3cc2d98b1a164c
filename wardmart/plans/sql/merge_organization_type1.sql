-- Without the keys, whose values are open.
WITH states AS (
    SELECT 'specialty' AS dimension, specialty_id AS member_id, change_id, specialty_name, specialty_code,
           specialty_category,
           to_json((specialty_name, specialty_code, specialty_category, specialty_description,
                    is_surgical IS TRUE, is_primary_care IS TRUE, requires_referral IS TRUE)) AS state
    FROM (FROM specialties UNION ALL BY NAME
          SELECT *, member_name AS specialty_name, member_code AS specialty_code FROM organization_changes)
    UNION ALL BY NAME
    SELECT 'department' AS dimension, department_id AS member_id, change_id, department_name, floor, capacity,
           to_json((department_name, department_code, floor, building, capacity, department_type, service_line,
                    is_inpatient IS TRUE, is_outpatient IS TRUE, is_emergency IS TRUE,
                    is_critical_care IS TRUE)) AS state
    FROM (FROM departments UNION ALL BY NAME
          SELECT *, member_name AS department_name, member_code AS department_code FROM organization_changes)
), ends AS (
    SELECT false AS is_final, * FROM states WHERE change_id IS NULL
    UNION ALL
    (SELECT true, * FROM states WHERE member_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY dimension, member_id ORDER BY change_id DESC NULLS LAST) = 1)
), copies AS (
    SELECT moments.is_final, 'provider' AS dimension, provider_id AS member_id,
           coalesce(s.specialty_name, 'Unknown Specialty') AS specialty_name,
           coalesce(s.specialty_code, 'UNK') AS specialty_code,
           coalesce(d.department_name, 'Unknown Department') AS department_name
    FROM providers p CROSS JOIN (VALUES (false), (true)) moments (is_final)
    LEFT JOIN ends s ON s.is_final = moments.is_final AND s.dimension = 'specialty' AND s.member_id = specialty_id
    LEFT JOIN ends d ON d.is_final = moments.is_final AND d.dimension = 'department' AND d.member_id = department_id
), members AS (
    FROM ends UNION ALL BY NAME
    SELECT *, to_json((specialty_name, specialty_code, department_name)) AS state FROM copies
)
SELECT later.* EXCLUDE (is_final, change_id, state),
       CASE WHEN earlier.state IS NULL THEN 'inserted' WHEN earlier.state = later.state THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (FROM members WHERE is_final) later
LEFT JOIN (FROM members WHERE NOT is_final) earlier USING (dimension, member_id)

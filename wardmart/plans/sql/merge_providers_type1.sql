SELECT n.provider_id, n.first_name, n.last_name, n.credential, n.specialty_id, n.department_id, n.is_active,
       coalesce(s.specialty_name, 'Unknown Specialty') AS specialty_name,
       coalesce(d.department_name, 'Unknown Department') AS department_name,
       CASE WHEN o.provider_id IS NULL THEN 'inserted'
            WHEN o.first_name IS NOT DISTINCT FROM n.first_name
             AND o.last_name IS NOT DISTINCT FROM n.last_name
             AND o.credential IS NOT DISTINCT FROM n.credential
             AND o.specialty_id IS NOT DISTINCT FROM n.specialty_id
             AND o.department_id IS NOT DISTINCT FROM n.department_id
             AND o.is_active IS NOT DISTINCT FROM n.is_active THEN 'unchanged'
            ELSE 'updated' END AS action,
       if(o.provider_id IS NULL, NULL, row_number() OVER arrival) AS key_before,
       row_number() OVER arrival AS key_after
FROM current_providers n LEFT JOIN providers o ON o.provider_id = n.provider_id
LEFT JOIN specialties s ON s.specialty_id = n.specialty_id
LEFT JOIN departments d ON d.department_id = n.department_id
JOIN (SELECT provider_id, min(coalesce(extract_date, DATE '1900-01-01')) AS loaded
      FROM provider_states GROUP BY 1) a ON a.provider_id = n.provider_id
WINDOW arrival AS (ORDER BY loaded, n.provider_id)

WITH units AS (
    SELECT department_id, arg_max(member_name, coalesce(change_id::HUGEINT, -1e30::HUGEINT)) AS department_name
    FROM (FROM organization_changes
          UNION ALL BY NAME SELECT department_id, department_name AS member_name FROM departments)
    GROUP BY 1
)
SELECT month_key, coalesce(u.department_id, -1) AS department_id,
       coalesce(department_name, 'Unknown Department') AS department_name, count(*) AS fact_rows,
       sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed, sum(diagnosis_count)::BIGINT AS diagnosis_links,
       sum(procedure_count)::BIGINT AS procedure_links,
       sum(diagnosis_count * procedure_count)::BIGINT AS pair_rows,
       if(month_key = -1, 0, total_allowed) AS summary_allowed
FROM final_admissions a JOIN final_measures USING (encounter_id)
LEFT JOIN units u ON u.department_id = a.department_id
GROUP BY 1, 2, 3

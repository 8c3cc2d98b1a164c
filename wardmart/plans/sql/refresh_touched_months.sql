SELECT month_key * 100 + 1 AS date_key, coalesce(d.department_id, -1) AS department_id,
       count(*) AS encounter_count, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed_amount,
       count(*) FILTER (is_readmission_30day) AS readmission_count
FROM final_facts f LEFT JOIN departments d ON d.department_id = f.department_id
WHERE on_calendar GROUP BY 1, 2

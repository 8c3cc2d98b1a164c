SELECT if(department_id = -1, -1, row_number() OVER (ORDER BY department_id = -1, department_id)) AS department_key,
       department_id, department_name, department_code, floor, building, capacity, department_type, service_line,
       is_inpatient IS TRUE AS is_inpatient,
       is_outpatient IS TRUE AS is_outpatient,
       is_emergency IS TRUE AS is_emergency,
       is_critical_care IS TRUE AS is_critical_care,
       NULL::VARCHAR AS phone, NULL::VARCHAR AS email
FROM (FROM departments UNION ALL BY NAME
      SELECT -1 AS department_id, 'Unknown Department' AS department_name, 'UNK' AS department_code,
             'Unknown' AS department_type)

SELECT name AS object_name, if(name LIKE 'vw%', 'view', 'table') AS object_type,
       (name LIKE 'dim%')::BIGINT + CASE name WHEN 'dim_specialty' THEN (SELECT count(*) FROM specialties)
                                              WHEN 'dim_department' THEN (SELECT count(*) FROM departments)
                                              ELSE 0 END AS rows_before,
       (name LIKE 'dim%')::BIGINT AS row_count, if(name LIKE 'dim%', 1, NULL)::BIGINT AS unknown_count
FROM unnest(['dim_date', 'dim_patient', 'dim_specialty', 'dim_department', 'dim_provider',
             'dim_encounter_type', 'dim_diagnosis', 'dim_procedure', 'fact_encounters',
             'bridge_encounter_diagnoses', 'bridge_encounter_procedures', 'fact_encounters_monthly_summary',
             'vw_encounter_summary', 'vw_readmission_analysis', 'vw_financial_summary']) objects (name)

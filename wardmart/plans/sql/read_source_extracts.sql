WITH cells AS (
    SELECT 'specialties' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM specialties
    UNION ALL
    SELECT 'departments' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM departments
    UNION ALL
    SELECT 'diagnosis_codes' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM diagnosis_codes
    UNION ALL
    SELECT 'procedure_codes' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM procedure_codes
    UNION ALL
    SELECT 'providers' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM providers
    UNION ALL
    SELECT 'provider_changes' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM provider_changes
    UNION ALL
    SELECT 'patients' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM patients
    UNION ALL
    SELECT 'encounters' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM encounters
    UNION ALL
    SELECT 'encounter_changes' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM encounter_changes
    UNION ALL
    SELECT 'encounter_diagnoses' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_procedures' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM encounter_procedures
    UNION ALL
    SELECT 'billing' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM billing
)
SELECT table_name,
       (SELECT count(*) FROM duckdb_columns() c WHERE c.table_name = t.table_name)::INT AS column_count,
       count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM unnest(['specialties', 'departments', 'diagnosis_codes', 'procedure_codes', 'providers',
             'provider_changes', 'patients', 'encounters', 'encounter_changes',
             'encounter_diagnoses', 'encounter_procedures', 'billing']) t (table_name)
LEFT JOIN cells USING (table_name) GROUP BY table_name

SELECT 'providers' AS child_table, 'specialty_id' AS child_column, 'specialties' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT specialty_id AS id, id NOT IN (SELECT specialty_id FROM specialties) AS is_absent
      FROM (SELECT DISTINCT * FROM providers))
UNION ALL
SELECT 'providers' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT department_id AS id, id NOT IN (SELECT department_id FROM departments) AS is_absent
      FROM (SELECT DISTINCT * FROM providers))
UNION ALL
SELECT 'encounters' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT patient_id AS id, id NOT IN (SELECT patient_id FROM patients) AS is_absent
      FROM (SELECT DISTINCT * FROM encounters))
UNION ALL
SELECT 'encounters' AS child_table, 'provider_id' AS child_column, 'providers' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT provider_id AS id, id NOT IN (SELECT provider_id FROM providers) AS is_absent
      FROM (SELECT DISTINCT * FROM encounters))
UNION ALL
SELECT 'encounters' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT department_id AS id, id NOT IN (SELECT department_id FROM departments) AS is_absent
      FROM (SELECT DISTINCT * FROM encounters))
UNION ALL
SELECT 'encounter_diagnoses' AS child_table, 'encounter_id' AS child_column, 'encounters' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT encounter_id AS id, id NOT IN (SELECT encounter_id FROM encounters) AS is_absent
      FROM (SELECT DISTINCT * FROM encounter_diagnoses))
UNION ALL
SELECT 'encounter_diagnoses' AS child_table, 'diagnosis_id' AS child_column, 'diagnosis_codes' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT diagnosis_id AS id, id NOT IN (SELECT diagnosis_id FROM diagnosis_codes) AS is_absent
      FROM (SELECT DISTINCT * FROM encounter_diagnoses))
UNION ALL
SELECT 'encounter_procedures' AS child_table, 'encounter_id' AS child_column, 'encounters' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT encounter_id AS id, id NOT IN (SELECT encounter_id FROM encounters) AS is_absent
      FROM (SELECT DISTINCT * FROM encounter_procedures))
UNION ALL
SELECT 'encounter_procedures' AS child_table, 'procedure_id' AS child_column, 'procedure_codes' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT procedure_id AS id, id NOT IN (SELECT procedure_id FROM procedure_codes) AS is_absent
      FROM (SELECT DISTINCT * FROM encounter_procedures))
UNION ALL
SELECT 'encounter_procedures' AS child_table, 'performing_provider_id' AS child_column, 'providers' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT performing_provider_id AS id, id NOT IN (SELECT provider_id FROM providers) AS is_absent
      FROM (SELECT DISTINCT * FROM encounter_procedures))
UNION ALL
SELECT 'billing' AS child_table, 'encounter_id' AS child_column, 'encounters' AS parent_table,
       count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows, count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT encounter_id AS id, id NOT IN (SELECT encounter_id FROM encounters) AS is_absent
      FROM (SELECT DISTINCT * FROM billing))

WITH screened AS (
    SELECT 'encounters' AS table_name, encounter_id, NULL::BIGINT AS row_id,
           if(encounter_date IS NULL, 'missing_date', NULL) AS missing, false AS is_superseded, copies
    FROM (SELECT *, count(*) AS copies FROM encounters GROUP BY ALL)
    UNION ALL
    SELECT 'encounter_diagnoses', encounter_id, diagnosis_id,
           if(diagnosis_sequence IS NULL, 'missing_sequence', NULL), false, copies
    FROM (SELECT *, count(*) AS copies FROM encounter_diagnoses GROUP BY ALL)
    UNION ALL
    SELECT 'encounter_procedures', encounter_id, line_id, NULL, false, copies
    FROM (SELECT *, count(*) AS copies FROM encounter_procedures GROUP BY ALL)
    UNION ALL
    SELECT 'billing', encounter_id, billing_id, NULL,
           EXISTS (FROM billing n WHERE n.encounter_id = b.encounter_id AND n.billing_id > b.billing_id), copies
    FROM (SELECT *, count(*) AS copies FROM billing GROUP BY ALL) b
)
FROM (SELECT table_name, encounter_id, row_id,
             concat_ws(',', missing,
                       if(table_name = 'encounters' OR encounter_id IN (SELECT encounter_id FROM admissions),
                          NULL, 'no_fact'),
                       if(is_superseded, 'superseded', NULL)) AS reasons,
             copies
      FROM screened)
WHERE reasons != ''

WITH links AS (
    SELECT 'diagnosis' AS code_set, encounter_id, diagnosis_id AS code_id, diagnosis_sequence AS link_sequence,
           NULL::BIGINT AS line_id, added_date
    FROM diagnosis_links LEFT JOIN diagnosis_codes USING (diagnosis_id)
    UNION ALL
    SELECT 'procedure', encounter_id, procedure_id, procedure_sequence, line_id, added_date
    FROM procedure_links LEFT JOIN procedure_codes USING (procedure_id)
), primaries AS (
    SELECT encounter_id, coalesce(min(nullif(diagnosis_id, -1)), -1) AS primary_diagnosis_id
    FROM diagnosis_links WHERE diagnosis_sequence = 1 GROUP BY 1
)
SELECT links.* EXCLUDE (added_date),
       code_id != -1 AND (added_date < DATE '2022-01-01') IS NOT TRUE AS was_repaired,
       (count(*) OVER (PARTITION BY code_set, encounter_id))::INT AS fact_count, primary_diagnosis_id
FROM links LEFT JOIN primaries USING (encounter_id)

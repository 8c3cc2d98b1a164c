WITH classified AS (
    SELECT *, translate(trim(icd10_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy,
           replace(tidy, '.', '') AS icd10_code_short,
           CASE WHEN regexp_matches(tidy, '^[A-H][0-9][0-9]') THEN 'Group 1'
                WHEN regexp_matches(tidy, '^[I-P][0-9][0-9]') THEN 'Group 2'
                WHEN regexp_matches(tidy, '^[Q-X][0-9][0-9]') THEN 'Group 3' END AS diagnosis_category
    FROM diagnosis_codes
)
SELECT if(diagnosis_id = -1, -1, row_number() OVER (ORDER BY diagnosis_id = -1, diagnosis_id)) AS diagnosis_key,
       diagnosis_id, icd10_code, icd10_description, icd10_code_short, diagnosis_category,
       body_system, severity_level,
       is_chronic IS TRUE AS is_chronic,
       is_acute IS TRUE AS is_acute,
       is_reportable IS TRUE AS is_reportable,
       is_preventable IS TRUE AS is_preventable
FROM (FROM classified UNION ALL BY NAME
      SELECT -1 AS diagnosis_id, 'UNK' AS icd10_code, 'Unknown Diagnosis' AS icd10_description,
             'Unknown' AS diagnosis_category)

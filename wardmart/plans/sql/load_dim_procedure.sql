WITH classified AS (
    SELECT *, substring(trim(cpt_code, ' '), 1, 5) AS cpt_code_short,
           CASE WHEN regexp_full_match(cpt_code_short, '[1-6][0-9]{4}') THEN 'Surgery'
                WHEN regexp_full_match(cpt_code_short, '7[0-9]{4}') THEN 'Radiology'
                WHEN regexp_full_match(cpt_code_short, '8[0-9]{4}') THEN 'Lab' END AS procedure_category
    FROM procedure_codes
)
SELECT if(procedure_id = -1, -1, row_number() OVER (ORDER BY procedure_id = -1, procedure_id)) AS procedure_key,
       procedure_id, cpt_code, cpt_description, cpt_code_short, procedure_category, procedure_type,
       body_region, relative_value_units, typical_reimbursement, typical_duration_minutes,
       requires_anesthesia IS TRUE AS requires_anesthesia,
       is_surgical IS TRUE AS is_surgical,
       is_invasive IS TRUE AS is_invasive,
       requires_pre_auth IS TRUE AS requires_pre_auth
FROM (FROM classified UNION ALL BY NAME
      SELECT -1 AS procedure_id, 'UNK' AS cpt_code, 'Unknown Procedure' AS cpt_description,
             'Unknown' AS procedure_category, 'Unknown' AS procedure_type)

SELECT if(specialty_id = -1, -1, row_number() OVER (ORDER BY specialty_id = -1, specialty_id)) AS specialty_key,
       specialty_id, specialty_name, specialty_code, specialty_category, specialty_description,
       is_surgical IS TRUE AS is_surgical,
       is_primary_care IS TRUE AS is_primary_care,
       requires_referral IS TRUE AS requires_referral
FROM (FROM specialties UNION ALL BY NAME
      SELECT -1 AS specialty_id, 'Unknown Specialty' AS specialty_name, 'UNK' AS specialty_code,
             'Unknown' AS specialty_category)

SELECT if(provider_id = -1, -1, row_number() OVER (ORDER BY provider_id = -1, provider_id)) AS provider_key,
       * EXCLUDE (specialty_category) RENAME (given AS first_name, family AS last_name)
FROM provider_members

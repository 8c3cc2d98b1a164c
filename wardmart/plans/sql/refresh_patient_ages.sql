SELECT patient_id, date_of_birth, age AS old_age,
       ((20270228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000)::INT AS new_age, age_group AS old_age_group,
       CASE WHEN new_age <= 17 THEN '0-17' WHEN new_age <= 35 THEN '18-35' WHEN new_age <= 50 THEN '36-50'
                WHEN new_age <= 65 THEN '51-65' WHEN new_age > 65 THEN '66+' ELSE 'Unknown' END AS new_age_group,
       (new_age // 10 * 10) || '-' || (new_age // 10 * 10 + 9) AS new_age_decade
FROM patient_members WHERE age_group != 'Unknown' AND new_age != age

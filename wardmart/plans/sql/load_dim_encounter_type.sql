SELECT t.*, t.encounter_type = 'Inpatient' AS is_admission,
       t.encounter_type IN ('Outpatient', 'ER', 'Telehealth') AS is_same_day,
       count(encounter_id) AS encounter_count, count(DISTINCT v.encounter_type) AS spelling_count
FROM visit_types t LEFT JOIN visits v ON v.visit_type = t.encounter_type
GROUP BY ALL

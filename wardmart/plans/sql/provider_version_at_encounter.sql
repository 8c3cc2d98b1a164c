SELECT a.encounter_id, a.provider_id, p.encounter_id IS NOT NULL AS has_version,
       coalesce(s.specialty_id, -1) AS specialty_id, coalesce(d.department_id, -1) AS department_id
FROM admissions a LEFT JOIN providers_at_admission p ON p.encounter_id = a.encounter_id
LEFT JOIN specialties s ON s.specialty_id = p.specialty_id
LEFT JOIN departments d ON d.department_id = p.department_id

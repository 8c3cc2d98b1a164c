-- Without the forecast itself, which depends on the model.
SELECT encounter_id, department_id, encounter_date
FROM admissions WHERE visit_type = 'Inpatient' AND discharge_date IS NULL

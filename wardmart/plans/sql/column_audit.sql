FROM (
SELECT 'patients', 'mrn', 'required', count(*),
       count(*) FILTER (mrn IS NULL) FROM patients
UNION ALL
SELECT 'patients', 'first_name', 'required', count(*),
       count(*) FILTER (first_name IS NULL) FROM patients
UNION ALL
SELECT 'patients', 'last_name', 'required', count(*),
       count(*) FILTER (last_name IS NULL) FROM patients
UNION ALL
SELECT 'patients', 'date_of_birth', 'required', count(*),
       count(*) FILTER (date_of_birth IS NULL) FROM patients
UNION ALL
SELECT 'patients', 'gender', 'required', count(*),
       count(*) FILTER (gender IS NULL) FROM patients
UNION ALL
SELECT 'providers', 'credential', 'required', count(*),
       count(*) FILTER (credential IS NULL) FROM providers
UNION ALL
SELECT 'encounters', 'encounter_date', 'required', count(*),
       count(*) FILTER (encounter_date IS NULL) FROM encounters
UNION ALL
SELECT 'encounters', 'encounter_type', 'required', count(*),
       count(*) FILTER (encounter_type IS NULL) FROM encounters
UNION ALL
SELECT 'encounter_diagnoses', 'diagnosis_sequence', 'required', count(*),
       count(*) FILTER (diagnosis_sequence IS NULL) FROM encounter_diagnoses
UNION ALL
SELECT 'encounter_procedures', 'procedure_date', 'required', count(*),
       count(*) FILTER (procedure_date IS NULL) FROM encounter_procedures
UNION ALL
SELECT 'billing', 'claim_amount', 'required', count(*),
       count(*) FILTER (claim_amount IS NULL) FROM billing
UNION ALL
SELECT 'billing', 'allowed_amount', 'required', count(*),
       count(*) FILTER (allowed_amount IS NULL) FROM billing
UNION ALL
SELECT 'patients', 'mrn', 'length', count(*),
       count(*) FILTER (length(mrn) > 20) FROM patients
UNION ALL
SELECT 'patients', 'first_name', 'length', count(*),
       count(*) FILTER (length(first_name) > 100) FROM patients
UNION ALL
SELECT 'patients', 'last_name', 'length', count(*),
       count(*) FILTER (length(last_name) > 100) FROM patients
UNION ALL
SELECT 'providers', 'credential', 'length', count(*),
       count(*) FILTER (length(credential) > 20) FROM providers
UNION ALL
SELECT 'providers', 'npi', 'length', count(*),
       count(*) FILTER (length(npi) > 10) FROM providers
UNION ALL
SELECT 'encounters', 'encounter_type', 'length', count(*),
       count(*) FILTER (length(encounter_type) > 50) FROM encounters
UNION ALL
SELECT 'encounter_procedures', 'procedure_modifier', 'length', count(*),
       count(*) FILTER (length(procedure_modifier) > 10) FROM encounter_procedures
UNION ALL
SELECT 'billing', 'claim_status', 'length', count(*),
       count(*) FILTER (length(claim_status) > 50) FROM billing
UNION ALL
SELECT 'patients', 'gender', 'code', count(*),
       count(*) FILTER (translate(trim(gender, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                        NOT IN ('M', 'F', 'O', 'U')) FROM patients
UNION ALL
SELECT 'providers', 'credential', 'code', count(*),
       count(*) FILTER (translate(trim(credential, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                        NOT IN ('MD', 'DO', 'NP', 'PA', 'RN')) FROM providers
UNION ALL
SELECT 'encounters', 'encounter_type', 'code', count(*),
       count(*) FILTER (translate(trim(encounter_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                        NOT IN ('INPATIENT', 'OUTPATIENT', 'ER', 'TELEHEALTH')) FROM encounters
UNION ALL
SELECT 'encounter_diagnoses', 'present_on_admission', 'code', count(*),
       count(*) FILTER (translate(trim(present_on_admission, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                        NOT IN ('Y', 'N', 'U', 'W')) FROM encounter_diagnoses
UNION ALL
SELECT 'billing', 'claim_status', 'code', count(*),
       count(*) FILTER (translate(trim(claim_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                        NOT IN ('PAID', 'PENDING', 'DENIED', 'PROCESSING')) FROM billing
) audit (table_name, column_name, rule, checked_rows, failing_rows)

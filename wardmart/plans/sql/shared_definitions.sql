-- Named subqueries that the statements in this folder build on.
-- DuckDB divides decimals as doubles, so the statements divide integers and round one spare digit.
WITH visit_types (encounter_type_key, encounter_type, encounter_type_code, encounter_type_category) AS (
    VALUES (1::BIGINT, 'Inpatient', 'IP', 'Acute'), (2, 'Outpatient', 'OP', 'Ambulatory'),
           (3, 'ER', 'ER', 'Emergency'), (4, 'Telehealth', 'TH', 'Virtual'), (-1, 'Unknown', 'UNK', 'Unknown')
),
-- Each encounter of the full extract once, and those that have an admission time with their history.
visits AS (
    SELECT *,
           coalesce((SELECT t.encounter_type FROM visit_types t
                     WHERE upper(t.encounter_type) = translate(trim(e.encounter_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
                    'Unknown') AS visit_type,
           year(encounter_date) BETWEEN 2015 AND 2034 AS on_calendar,
           if(on_calendar, strftime(encounter_date, '%Y%m%d')::INT, -1) AS date_key,
           if(on_calendar, strftime(encounter_date, '%Y%m')::INT, -1) AS month_key
    FROM (SELECT DISTINCT * FROM encounters) e
),
admissions AS (
    SELECT *,
           if(patient_id IS NULL, NULL, row_number() OVER in_time)::INT AS encounter_sequence_number,
           if(patient_id IS NULL, NULL, lag(encounter_id) OVER in_time) AS previous_encounter_id,
           if(patient_id IS NULL, NULL,
              encounter_date::DATE - lag(encounter_date::DATE) OVER in_time)::INT AS days_since_last_encounter,
           (SELECT max(o.discharge_date) FROM visits o
            WHERE o.patient_id = v.patient_id AND o.encounter_id != v.encounter_id
              AND o.visit_type = 'Inpatient' AND v.visit_type = 'Inpatient'
              AND o.encounter_date IS NOT NULL AND o.discharge_date < v.encounter_date) AS prior_discharge
    FROM visits v
    WHERE encounter_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)
),
-- The same after all encounter changes.
final_states AS (
    FROM (FROM encounter_changes UNION ALL BY NAME FROM encounters)
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY change_id DESC NULLS LAST) = 1
),
final_visits AS (
    SELECT *,
           coalesce((SELECT t.encounter_type FROM visit_types t
                     WHERE upper(t.encounter_type) = translate(trim(e.encounter_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
                    'Unknown') AS visit_type,
           year(encounter_date) BETWEEN 2015 AND 2034 AS on_calendar,
           if(on_calendar, strftime(encounter_date, '%Y%m%d')::INT, -1) AS date_key,
           if(on_calendar, strftime(encounter_date, '%Y%m')::INT, -1) AS month_key
    FROM (FROM final_states WHERE is_deleted IS NOT TRUE) e
),
final_admissions AS (
    SELECT *,
           if(patient_id IS NULL, NULL, row_number() OVER in_time)::INT AS encounter_sequence_number,
           if(patient_id IS NULL, NULL, lag(encounter_id) OVER in_time) AS previous_encounter_id,
           if(patient_id IS NULL, NULL,
              encounter_date::DATE - lag(encounter_date::DATE) OVER in_time)::INT AS days_since_last_encounter,
           (SELECT max(o.discharge_date) FROM final_visits o
            WHERE o.patient_id = v.patient_id AND o.encounter_id != v.encounter_id
              AND o.visit_type = 'Inpatient' AND v.visit_type = 'Inpatient'
              AND o.encounter_date IS NOT NULL AND o.discharge_date < v.encounter_date) AS prior_discharge
    FROM final_visits v
    WHERE encounter_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)
),
bills AS (
    SELECT *,
           coalesce((SELECT s FROM (VALUES ('Paid'), ('Pending'), ('Denied'), ('Processing')) known (s)
                     WHERE upper(s) = translate(trim(claim_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
                    claim_status) AS status,
           billing_id = max(billing_id) OVER (PARTITION BY encounter_id) AS is_current
    FROM (SELECT DISTINCT * FROM billing)
),
current_bills AS (FROM bills WHERE is_current),
current_patients AS (
    FROM patients QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY change_id DESC) = 1
),
patient_members AS (
    SELECT patient_id, coalesce(mrn, 'UNKNOWN') AS mrn, given AS first_name, family AS last_name,
           given || ' ' || family AS full_name,
           if(years IS NULL, DATE '1900-01-01', date_of_birth) AS date_of_birth,
           coalesce(years, 0) AS age,
           CASE WHEN years <= 17 THEN '0-17' WHEN years <= 35 THEN '18-35' WHEN years <= 50 THEN '36-50'
                WHEN years <= 65 THEN '51-65' WHEN years > 65 THEN '66+' ELSE 'Unknown' END AS age_group,
           coalesce((years // 10 * 10) || '-' || (years // 10 * 10 + 9), 'Unknown') AS age_decade,
           if(code IN ('M', 'F', 'O'), code, 'U') AS gender,
           CASE code WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'O' THEN 'Other'
                ELSE 'Unknown' END AS gender_description,
           effective_date, DATE '9999-12-31' AS end_date, true AS is_current,
           is_test_patient IS TRUE AS is_test_patient
    FROM (SELECT *,
                 coalesce(nullif(trim(first_name, ' '), ''), 'Unknown') AS given,
                 coalesce(nullif(trim(last_name, ' '), ''), 'Patient') AS family,
                 translate(trim(gender, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
                 if(date_of_birth <= DATE '2027-01-07',
                    ((20270107 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000)::INT, NULL) AS years
          FROM (FROM current_patients
                UNION ALL BY NAME SELECT -1 AS patient_id, DATE '1900-01-01' AS effective_date))
),
provider_members AS (
    SELECT provider_id,
           coalesce(nullif(trim(p.first_name, ' '), ''), 'Unknown') AS given,
           coalesce(nullif(trim(p.last_name, ' '), ''), 'Provider') AS family,
           given || ' ' || family AS full_name,
           coalesce(nullif(translate(trim(p.credential, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''),
                    'UNK') AS credential,
           npi, coalesce(s.specialty_id, -1) AS specialty_id,
           coalesce(s.specialty_name, 'Unknown Specialty') AS specialty_name,
           coalesce(s.specialty_code, 'UNK') AS specialty_code,
           if(s.specialty_id IS NULL, 'Unknown', s.specialty_category) AS specialty_category,
           coalesce(d.department_id, -1) AS department_id,
           coalesce(d.department_name, 'Unknown Department') AS department_name,
           provider_type, p.is_active IS NOT FALSE AS is_active, hire_date
    FROM (FROM providers
          UNION ALL BY NAME SELECT -1 AS provider_id, 'Unknown' AS provider_type, false AS is_active) p
    LEFT JOIN specialties s ON s.specialty_id = p.specialty_id
    LEFT JOIN departments d ON d.department_id = p.department_id
),
provider_states AS (SELECT DISTINCT * FROM (FROM provider_changes UNION ALL BY NAME FROM providers)),
current_providers AS (
    FROM provider_states
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY change_id DESC NULLS LAST) = 1
),
providers_at_admission AS (
    SELECT a.encounter_id, s.specialty_id, s.department_id
    FROM admissions a JOIN provider_states s USING (provider_id)
    WHERE s.effective_date IS NULL OR s.effective_date <= a.encounter_date::DATE
    QUALIFY row_number() OVER (
        PARTITION BY a.encounter_id ORDER BY s.effective_date DESC NULLS LAST, s.change_id DESC) = 1
),
diagnosis_links AS (
    SELECT encounter_id, coalesce(c.diagnosis_id, -1) AS diagnosis_id, diagnosis_sequence,
           coalesce(c.icd10_code, 'UNK') AS icd10_code,
           coalesce(c.icd10_description, 'Unknown Diagnosis') AS icd10_description,
           list(translate(trim(present_on_admission, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS indicators
    FROM encounter_diagnoses d LEFT JOIN diagnosis_codes c ON c.diagnosis_id = d.diagnosis_id
    WHERE diagnosis_sequence IS NOT NULL AND encounter_id IN (SELECT encounter_id FROM admissions)
    GROUP BY 1, 2, 3, 4, 5
),
procedure_links AS (
    SELECT *, row_number() OVER (
                  PARTITION BY encounter_id ORDER BY procedure_date, procedure_id, line_id
              )::INT AS procedure_sequence
    FROM (SELECT DISTINCT l.* REPLACE (coalesce(c.procedure_id, -1) AS procedure_id,
                                       coalesce(procedure_date, DATE '1900-01-01') AS procedure_date,
                                       coalesce(procedure_quantity, 1) AS procedure_quantity),
                 coalesce(c.cpt_code, 'UNK') AS cpt_code,
                 coalesce(c.cpt_description, 'Unknown Procedure') AS cpt_description, relative_value_units
          FROM encounter_procedures l LEFT JOIN procedure_codes c ON c.procedure_id = l.procedure_id
          WHERE encounter_id IN (SELECT encounter_id FROM admissions))
),
-- The fact, with business ids in place of keys and with the attributes that reports group by.
facts AS (
    SELECT a.* EXCLUDE (patient_id, provider_id, department_id, encounter_type, visit_type),
           a.patient_id AS source_patient_id, a.provider_id AS source_provider_id,
           a.visit_type AS encounter_type,
           if(a.patient_id IN (SELECT patient_id FROM patients), a.patient_id, -1) AS patient_id,
           p.provider_id, p.specialty_id, p.specialty_name,
           coalesce(d.department_id, -1) AS department_id,
           coalesce(d.department_name, 'Unknown Department') AS department_name,
           if(d.department_id IS NULL, 'Unknown', d.department_type) AS department_type, d.floor, d.capacity,
           if(on_calendar, encounter_date::DATE, DATE '1900-01-01') AS calendar_date,
           year(calendar_date)::INT AS year, quarter(calendar_date)::INT AS quarter,
           month(calendar_date)::INT AS month,
           if(on_calendar, monthname(encounter_date), 'Unknown') AS month_name,
           (SELECT count(*) FROM diagnosis_links l WHERE l.encounter_id = a.encounter_id)::INT AS diagnosis_count,
           (SELECT count(*) FROM procedure_links l WHERE l.encounter_id = a.encounter_id)::INT AS procedure_count,
           coalesce(b.claim_amount, 0) AS claim_amount, coalesce(b.allowed_amount, 0) AS allowed_amount,
           coalesce(b.patient_responsibility, 0) AS patient_responsibility,
           coalesce(b.insurance_payment, 0) AS insurance_payment,
           b.billing_id, b.status AS claim_status, b.claim_date, b.payment_date,
           epoch_us(discharge_date) - epoch_us(encounter_date) AS stay_microseconds,
           (stay_microseconds // 3600000000)::INT AS length_of_stay_hours,
           (stay_microseconds // 86400000 * 0.001)::DECIMAL(10, 2) AS length_of_stay_days,
           (encounter_date <= prior_discharge + INTERVAL 168 HOURS) IS TRUE AS is_readmission_7day,
           (encounter_date <= prior_discharge + INTERVAL 720 HOURS) IS TRUE AS is_readmission_30day,
           (encounter_date <= prior_discharge + INTERVAL 2160 HOURS) IS TRUE AS is_readmission_90day
    FROM admissions a
    JOIN provider_members p
      ON p.provider_id = if(a.provider_id IN (SELECT provider_id FROM providers), a.provider_id, -1)
    LEFT JOIN departments d ON d.department_id = a.department_id
    LEFT JOIN current_bills b ON b.encounter_id = a.encounter_id
),
discharges AS (FROM facts WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL),
final_facts AS (
    SELECT a.*, coalesce(b.allowed_amount, 0) AS allowed_amount,
           (encounter_date <= prior_discharge + INTERVAL 720 HOURS) IS TRUE AS is_readmission_30day,
           (SELECT count(DISTINCT line_id) FROM encounter_procedures l
            WHERE l.encounter_id = a.encounter_id) AS procedure_links
    FROM final_admissions a LEFT JOIN current_bills b ON b.encounter_id = a.encounter_id
),
-- Each encounter's measures once the late diagnoses, procedure lines and bills are applied.
final_measures AS (
    SELECT encounter_id, coalesce(diagnoses, 0)::INT AS diagnosis_count, coalesce(lines, 0)::INT AS procedure_count,
           coalesce(claim_amount, 0) AS claim_amount, coalesce(allowed_amount, 0) AS allowed_amount
    FROM final_states
    LEFT JOIN (SELECT encounter_id, count(DISTINCT (coalesce(c.diagnosis_id, -1), diagnosis_sequence)) AS diagnoses
               FROM (FROM late_diagnoses UNION ALL BY NAME FROM encounter_diagnoses) d
               LEFT JOIN diagnosis_codes c ON c.diagnosis_id = d.diagnosis_id
               WHERE diagnosis_sequence IS NOT NULL GROUP BY 1) USING (encounter_id)
    LEFT JOIN (SELECT encounter_id, count(*) AS lines
               FROM (FROM (FROM late_procedures UNION ALL BY NAME FROM encounter_procedures)
                     QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC NULLS LAST) = 1)
               GROUP BY 1) USING (encounter_id)
    LEFT JOIN (SELECT encounter_id, claim_amount, allowed_amount
               FROM (FROM (FROM late_billing UNION ALL BY NAME FROM billing)
                     QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY change_id DESC NULLS LAST) = 1)
               QUALIFY billing_id = max(billing_id) OVER (PARTITION BY encounter_id)) USING (encounter_id)
),
-- Every inpatient discharge beside each other inpatient admission within 30 days after it.
readmission_links AS (
    SELECT a.encounter_id AS earlier_id, b.encounter_id AS later_id, a.patient_id, a.provider_id,
           a.discharge_date, b.encounter_date AS readmit_date, a.encounter_date IS NOT NULL AS joins_facts
    FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND a.encounter_id != b.encounter_id
    WHERE a.visit_type = 'Inpatient' AND b.visit_type = 'Inpatient'
      AND b.encounter_date > a.discharge_date AND b.encounter_date <= a.discharge_date + INTERVAL 720 HOURS
),
monthly_summary AS (
    SELECT month_key * 100 + 1 AS date_key, specialty_id, department_id, encounter_type,
           count(*) AS encounter_count, count(DISTINCT patient_id) AS unique_patients,
           count(DISTINCT provider_id) AS unique_providers,
           sum(claim_amount)::DECIMAL(22, 2) AS total_claim_amount,
           sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed_amount,
           ((sum(claim_amount) * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS avg_claim_amount,
           ((sum(allowed_amount) * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS avg_allowed_amount,
           sum(diagnosis_count)::BIGINT AS total_diagnoses, sum(procedure_count)::BIGINT AS total_procedures,
           ((total_diagnoses * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS avg_diagnoses_per_encounter,
           ((total_procedures * 1000)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(12, 2) AS avg_procedures_per_encounter,
           count(*) FILTER (is_readmission_30day) AS readmission_count,
           ((readmission_count * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.001)::DECIMAL(5, 2) AS readmission_rate,
           ((sum(length_of_stay_days) * 1000)::BIGINT // nullif(count(discharge_date), 0) * 0.001)::DECIMAL(10, 2)
               AS avg_length_of_stay_days,
           round(coalesce(sum(length_of_stay_days), 0))::BIGINT AS total_patient_days
    FROM facts WHERE on_calendar GROUP BY 1, 2, 3, 4
)

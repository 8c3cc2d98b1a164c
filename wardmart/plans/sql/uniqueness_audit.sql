SELECT 'patient_id' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM patients
      WHERE patient_id IS NOT NULL
      GROUP BY patient_id)
UNION ALL
SELECT 'patient_mrn' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM current_patients
      WHERE mrn IS NOT NULL
      GROUP BY mrn)
UNION ALL
SELECT 'provider_id' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM providers
      WHERE provider_id IS NOT NULL
      GROUP BY provider_id)
UNION ALL
SELECT 'encounter_id' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM encounters
      WHERE encounter_id IS NOT NULL
      GROUP BY encounter_id)
UNION ALL
SELECT 'diagnosis_link' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM encounter_diagnoses
      WHERE encounter_id IS NOT NULL AND diagnosis_id IS NOT NULL AND diagnosis_sequence IS NOT NULL
      GROUP BY encounter_id, diagnosis_id, diagnosis_sequence)
UNION ALL
SELECT 'procedure_line' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM encounter_procedures
      WHERE line_id IS NOT NULL
      GROUP BY line_id)
UNION ALL
SELECT 'billing_id' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM billing
      WHERE billing_id IS NOT NULL
      GROUP BY billing_id)
UNION ALL
SELECT 'bill_per_encounter' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       count(*) FILTER (n > 1) AS duplicate_keys, checked_rows - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM bills
      WHERE encounter_id IS NOT NULL
      GROUP BY encounter_id)

-- The scored cases and their outcomes, without the prediction.
SELECT encounter_id, encounter_id IN (SELECT earlier_id FROM readmission_links) AS was_followed
FROM discharges
WHERE source_patient_id IS NOT NULL AND discharge_date >= encounter_date
  AND discharge_date::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-11-30'

SELECT encounter_id, date_key, month_key, encounter_date, discharge_date, source_patient_id,
       claim_amount, allowed_amount
FROM facts WHERE encounter_date::DATE BETWEEN DATE '2024-02-29' AND DATE '2024-07-01'

SELECT encounter_id, billing_id,
       (SELECT count(*) FROM bills b WHERE b.encounter_id = f.encounter_id)::INT AS bill_count,
       claim_amount, allowed_amount, patient_responsibility, insurance_payment,
       claim_status, claim_date, payment_date
FROM facts f

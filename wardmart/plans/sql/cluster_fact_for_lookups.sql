-- Without the file name.
SELECT encounter_id, date_key, specialty_id, claim_amount, allowed_amount FROM facts

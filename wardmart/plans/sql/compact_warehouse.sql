-- Without the keys and the file name, whose values are open.
SELECT encounter_id, month_key, encounter_date, discharge_date, allowed_amount, procedure_links FROM final_facts

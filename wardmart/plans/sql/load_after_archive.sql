SELECT encounter_id, if(month_key BETWEEN 201501 AND 202212, 'archive', 'live') AS store, month_key,
       encounter_date, allowed_amount, procedure_links, encounter_sequence_number, is_readmission_30day
FROM final_facts

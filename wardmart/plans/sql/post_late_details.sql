FROM final_measures SEMI JOIN admissions USING (encounter_id)

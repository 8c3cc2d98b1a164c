SELECT encounter_id, length_of_stay_hours, length_of_stay_days, wait_time_minutes,
       is_planned_readmission IS TRUE AS is_planned_readmission, had_complication IS TRUE AS had_complication
FROM facts

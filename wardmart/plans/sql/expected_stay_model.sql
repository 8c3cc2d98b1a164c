-- The scored cases and their outcomes, without the prediction.
SELECT encounter_id, length_of_stay_hours AS actual_hours
FROM discharges WHERE discharge_date >= encounter_date AND year IN (2025, 2026)

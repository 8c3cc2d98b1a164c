SELECT department_id, year, department_name, department_type, capacity, count(*) AS encounter_count,
       count(*) - count(discharge_date) AS open_count, count(*) FILTER (had_complication) AS complication_count,
       ((sum(wait_time_minutes) * 1000)::BIGINT // nullif(count(wait_time_minutes), 0) * 0.001)::DECIMAL(12, 2)
           AS avg_wait_minutes,
       ((sum(length_of_stay_days) * 1000)::BIGINT // nullif(count(discharge_date), 0) * 0.001)::DECIMAL(10, 2)
           AS avg_length_of_stay_days,
       coalesce(sum(length_of_stay_days), 0)::DECIMAL(22, 2) AS total_stay_days
FROM facts GROUP BY 1, 2, 3, 4, 5

SELECT month_key, count(*) AS fact_rows, count(*) AS distinct_keys,
       sum(procedure_links)::BIGINT AS procedure_links, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
       count(*) FILTER (on_calendar) AS summary_encounters
FROM final_facts GROUP BY 1

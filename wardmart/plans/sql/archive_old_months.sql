SELECT if(on_calendar AND month_key < 202301, 'archive', 'live') AS store, month_key, count(*) AS fact_rows,
       sum(diagnosis_count)::BIGINT AS diagnosis_links, sum(procedure_count)::BIGINT AS procedure_links,
       sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM facts GROUP BY 1, 2

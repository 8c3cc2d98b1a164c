WITH totals AS (
    SELECT provider_id, specialty_name,
           (SELECT count(*) FROM facts f WHERE f.provider_id = p.provider_id) AS encounter_count,
           (SELECT coalesce(sum(allowed_amount), 0) FROM facts f
            WHERE f.provider_id = p.provider_id)::DECIMAL(22, 2) AS total_allowed,
           (SELECT count(*) FROM procedure_links WHERE performing_provider_id = provider_id) AS performed_lines,
           (SELECT coalesce(sum(procedure_quantity * relative_value_units), 0) FROM procedure_links
            WHERE performing_provider_id = provider_id)::DECIMAL(22, 2) AS work_units
    FROM provider_members p WHERE provider_id != -1
)
SELECT *, (rank() OVER (PARTITION BY specialty_name ORDER BY total_allowed DESC))::INT AS revenue_rank
FROM totals

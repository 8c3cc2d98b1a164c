SELECT procedure_id, cpt_code, count(*) AS line_count, count(DISTINCT encounter_id) AS encounter_count,
       sum((cents // procedure_count + if(procedure_sequence = 1, cents % procedure_count, 0)) * 0.01)
           ::DECIMAL(22, 2) AS allocated_amount
FROM (SELECT *, (allowed_amount * 100)::BIGINT AS cents FROM facts) JOIN procedure_links USING (encounter_id)
GROUP BY 1, 2

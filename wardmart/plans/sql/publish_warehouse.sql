WITH links AS (
    SELECT encounter_id, count(DISTINCT (coalesce(c.diagnosis_id, -1), diagnosis_sequence)) AS diagnosis_links
    FROM encounter_diagnoses d LEFT JOIN diagnosis_codes c ON c.diagnosis_id = d.diagnosis_id
    WHERE diagnosis_sequence IS NOT NULL GROUP BY 1
)
SELECT if(on_calendar, year(encounter_date), 1900)::INT AS year, count(*) AS fact_rows,
       coalesce(sum(diagnosis_links), 0)::BIGINT AS diagnosis_links,
       sum(procedure_links)::BIGINT AS procedure_links, count(*) FILTER (on_calendar) AS summary_encounters,
       count(*) AS view_encounters, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM final_facts LEFT JOIN links USING (encounter_id) GROUP BY 1

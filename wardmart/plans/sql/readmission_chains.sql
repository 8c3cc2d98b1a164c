WITH RECURSIVE links AS (
    SELECT unnest([earlier_id, later_id]) AS one, unnest([later_id, earlier_id]) AS other
    FROM readmission_links WHERE joins_facts
), reached (encounter_id, stay) AS (
    SELECT one, one FROM links
    UNION
    SELECT encounter_id, other FROM reached JOIN links ON one = stay
)
SELECT chain_id, source_patient_id AS patient_id, count(*) AS stay_count,
       min(encounter_date) AS first_admission, max(discharge_date) AS last_discharge,
       bool_or(discharge_date IS NULL) AS has_open_stay, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM facts JOIN (SELECT encounter_id, min(stay) AS chain_id FROM reached GROUP BY 1) USING (encounter_id)
GROUP BY 1, 2

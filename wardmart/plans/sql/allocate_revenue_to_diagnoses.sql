WITH placed AS (
    SELECT encounter_id, coalesce(l.diagnosis_id, -1) AS diagnosis_id,
           coalesce(l.diagnosis_sequence, 0) AS diagnosis_sequence, greatest(diagnosis_count, 1) AS link_count,
           (allowed_amount * 100)::BIGINT AS cents,
           row_number() OVER (PARTITION BY encounter_id ORDER BY l.diagnosis_sequence, l.diagnosis_id) AS place
    FROM facts LEFT JOIN diagnosis_links l USING (encounter_id)
)
SELECT * EXCLUDE (cents, place),
       ((cents // link_count + if(place = 1, cents % link_count, 0)) * 0.01)::DECIMAL(12, 2) AS allocated_amount
FROM placed

WITH batches AS (
    SELECT 1 AS batch, NULL AS extract_date, TIMESTAMP '2027-01-03 02:00' AS clock
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY extract_date), extract_date, extract_date + INTERVAL 2 HOURS
    FROM (SELECT DISTINCT extract_date FROM encounter_changes)
), states AS (
    SELECT batch, clock, encounter_id,
           if(is_deleted IS TRUE OR encounter_date IS NULL, NULL,
              to_json((patient_id, provider_id, department_id, encounter_type, encounter_date, discharge_date,
                       wait_time_minutes, is_planned_readmission, had_complication))) AS stored
    FROM (FROM encounter_changes UNION ALL BY NAME FROM encounters) e
    JOIN batches b ON e.extract_date IS NULL OR e.extract_date <= b.extract_date
    QUALIFY row_number() OVER (PARTITION BY batch, encounter_id ORDER BY change_id DESC NULLS LAST) = 1
), steps AS (
    SELECT *, lag(stored) OVER (PARTITION BY encounter_id ORDER BY batch) AS earlier,
           stored IS NOT NULL AND earlier IS NULL AS is_insert
    FROM states
), keyed AS (
    SELECT *, if(is_insert, row_number() OVER (PARTITION BY is_insert ORDER BY batch, encounter_id), NULL) AS key
    FROM steps
)
SELECT max(key) AS encounter_key, encounter_id,
       (max(batch) FILTER (stored IS DISTINCT FROM earlier))::INT AS etl_batch_id,
       max(clock) FILTER (is_insert) AS etl_loaded_date,
       max(clock) FILTER (stored IS DISTINCT FROM earlier) AS etl_updated_date, 'OLTP' AS source_system
FROM keyed GROUP BY encounter_id HAVING arg_max(stored IS NOT NULL, batch)

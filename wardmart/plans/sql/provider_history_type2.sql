-- Without the surrogate key, which depends on the order of delivery.
WITH daily AS (
    FROM (SELECT * REPLACE (coalesce(effective_date, DATE '1900-01-01') AS effective_date) FROM provider_states)
    QUALIFY row_number() OVER (PARTITION BY provider_id, effective_date ORDER BY change_id DESC NULLS LAST) = 1
), starts AS (
    FROM daily
    WINDOW in_time AS (PARTITION BY provider_id ORDER BY effective_date)
    QUALIFY row_number() OVER in_time = 1
        OR specialty_id IS DISTINCT FROM lag(specialty_id) OVER in_time
        OR department_id IS DISTINCT FROM lag(department_id) OVER in_time
)
SELECT provider_id, effective_date,
       coalesce(lead(effective_date) OVER in_time - 1, DATE '9999-12-31') AS end_date,
       (row_number() OVER in_time)::INT AS version_number,
       lead(effective_date) OVER in_time IS NULL AS is_current, specialty_id, department_id
FROM starts
WINDOW in_time AS (PARTITION BY provider_id ORDER BY effective_date)

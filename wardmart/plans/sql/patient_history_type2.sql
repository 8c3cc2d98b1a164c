-- Without the surrogate key, which depends on the order of delivery.
WITH daily AS (
    FROM patients
    QUALIFY row_number() OVER (PARTITION BY patient_id, effective_date ORDER BY change_id DESC NULLS LAST) = 1
), starts AS (
    FROM daily
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY effective_date)
    QUALIFY row_number() OVER in_time = 1
        OR mrn IS DISTINCT FROM lag(mrn) OVER in_time
        OR first_name IS DISTINCT FROM lag(first_name) OVER in_time
        OR last_name IS DISTINCT FROM lag(last_name) OVER in_time
        OR date_of_birth IS DISTINCT FROM lag(date_of_birth) OVER in_time
        OR gender IS DISTINCT FROM lag(gender) OVER in_time
)
SELECT patient_id, effective_date,
       coalesce(lead(effective_date) OVER in_time - 1, DATE '9999-12-31') AS end_date,
       (row_number() OVER in_time)::INT AS version_number,
       lead(effective_date) OVER in_time IS NULL AS is_current, mrn, first_name, last_name, date_of_birth, gender
FROM starts
WINDOW in_time AS (PARTITION BY patient_id ORDER BY effective_date)

WITH ranges AS (
    SELECT 'p_' || year(range) || '_q' || quarter(range) AS partition_name,
           strftime(range + INTERVAL 3 MONTHS, '%Y%m%d')::INT AS upper_bound
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 3 MONTHS)
    UNION ALL
    SELECT 'p_future', NULL
), placed AS (
    SELECT date_key, (SELECT min(upper_bound) FROM ranges WHERE upper_bound > date_key) AS bound FROM admissions
)
SELECT partition_name, upper_bound, count(date_key) AS row_count,
       min(date_key) AS min_date_key, max(date_key) AS max_date_key
FROM ranges LEFT JOIN placed ON bound IS NOT DISTINCT FROM upper_bound GROUP BY 1, 2

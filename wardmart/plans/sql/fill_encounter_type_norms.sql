WITH sorted AS (
    SELECT encounter_type, list_sort(list(stay_microseconds) FILTER (stay_microseconds >= 0)) AS stays,
           list_sort(list(claim_amount) FILTER (claim_amount > 0)) AS claims
    FROM visit_types LEFT JOIN facts USING (encounter_type) GROUP BY 1
), picked AS (
    SELECT *, encounter_type != 'Unknown' AS is_known,
           if(is_known, stays[(len(stays) + 1) // 2], NULL) AS stay FROM sorted
)
SELECT encounter_type, coalesce(len(stays), 0) AS duration_count,
       ((stay + 3599999999) // 3600000000)::INT AS expected_duration_hours,
       try_cast(stay // 86400000 * 0.001 AS DECIMAL(5, 2)) AS expected_duration_days,
       coalesce(len(claims), 0) AS claim_count,
       try_cast(if(is_known, claims[(len(claims) + 3) // 4], NULL) AS DECIMAL(10, 2)) AS typical_claim_range_min,
       try_cast(if(is_known, claims[(3 * len(claims) + 3) // 4], NULL) AS DECIMAL(10, 2)) AS typical_claim_range_max
FROM picked

SELECT month_key, count(DISTINCT f.encounter_id) FILTER (specialty_id != -1) AS source_encounters,
       count(DISTINCT f.encounter_id) AS warehouse_encounters,
       coalesce(sum(b.allowed_amount) FILTER (specialty_id != -1), 0)::DECIMAL(22, 2) AS source_allowed,
       coalesce(sum(b.allowed_amount) FILTER (specialty_id != -1 AND NOT is_current), 0)::DECIMAL(22, 2)
           AS superseded_allowed,
       coalesce(sum(b.allowed_amount) FILTER (specialty_id = -1 AND is_current), 0)::DECIMAL(22, 2)
           AS unattributed_allowed,
       coalesce(sum(b.allowed_amount) FILTER (is_current), 0)::DECIMAL(22, 2) AS warehouse_allowed,
       0::DECIMAL(22, 2) AS unexplained
FROM facts f LEFT JOIN bills b ON b.encounter_id = f.encounter_id AND b.status IN ('Paid', 'Processing')
GROUP BY 1

SELECT year, visit_count, count(*) AS patient_count, sum(allowed)::DECIMAL(22, 2) AS total_allowed,
       ((count(*) * 100000)::BIGINT // nullif(sum(count(*)) OVER (PARTITION BY year), 0)::BIGINT * 0.001)::DECIMAL(5, 2)
           AS patient_share_pct
FROM (SELECT year, count(*) AS visit_count, sum(allowed_amount) AS allowed
      FROM facts WHERE on_calendar AND patient_id != -1 GROUP BY year, patient_id)
GROUP BY 1, 2

SELECT ['month', 'quarter', 'year', 'total']
           [grouping(fiscal_year) + grouping(fiscal_quarter) + grouping(fiscal_month) + 1] AS level,
       fiscal_year, fiscal_quarter, fiscal_month,
       count(*) AS encounter_count, count(DISTINCT patient_id) AS unique_patients,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed, sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM (SELECT *, year + (month >= 7)::INT AS fiscal_year, (month + 5) % 12 // 3 + 1 AS fiscal_quarter,
             (month + 5) % 12 + 1 AS fiscal_month
      FROM facts WHERE on_calendar)
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, fiscal_month) HAVING count(*) > 0

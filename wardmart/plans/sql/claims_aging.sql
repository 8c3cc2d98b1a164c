SELECT month_end, specialty_name,
       CASE WHEN month_end - claim_date <= 30 THEN '0-30' WHEN month_end - claim_date <= 60 THEN '31-60'
            WHEN month_end - claim_date <= 90 THEN '61-90' ELSE '91+' END AS age_band,
       count(*) AS claim_count, sum(claim_amount)::DECIMAL(22, 2) AS total_claimed,
       sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM facts
JOIN (SELECT last_day(first_day) AS month_end
      FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) months (first_day))
  ON claim_date <= month_end AND coalesce(payment_date > month_end, true)
WHERE claim_status IS DISTINCT FROM 'Denied' AND (claim_status IS DISTINCT FROM 'Paid' OR payment_date IS NOT NULL)
GROUP BY ALL

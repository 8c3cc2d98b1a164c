WITH days AS (
    SELECT range::DATE AS d, make_date(year(range) - (month(range) < 7)::INT, 7, 1) AS fiscal_start
    FROM range(DATE '2015-01-01', DATE '2035-01-01', INTERVAL 1 DAY)
), calendar AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
           monthname(d)[:3] AS month_abbr, week(d)::INT AS week_of_year, day(d)::INT AS day_of_month,
           isodow(d)::INT AS day_of_week, dayname(d) AS day_name, dayname(d)[:3] AS day_abbr,
           isodow(d) > 5 AS is_weekend, strftime(d, '%m-%d') IN ('01-01', '12-25') AS is_holiday,
           isodow(d) <= 5 AS is_weekday, (year(fiscal_start) + 1)::INT AS fiscal_year,
           ((month(d) + 5) % 12 // 3 + 1)::INT AS fiscal_quarter, ((month(d) + 5) % 12 + 1)::INT AS fiscal_month,
           ((d - fiscal_start) // 7 + 1)::INT AS fiscal_week, dayofyear(d)::INT AS day_of_year,
           ((day(d) - 1) // 7 + 1)::INT AS week_of_month
    FROM days
    UNION ALL
    SELECT -1, DATE '1900-01-01', 1900, 1, 1, 'Unknown', 'Unk', 1, 1, 1, 'Unknown', 'Unk',
           false, false, true, 1900, 1, 1, 1, 1, 1
)
SELECT *, (SELECT count(*) FROM admissions a WHERE a.date_key = c.date_key) AS encounter_count
FROM calendar c

FROM monthly_summary WHERE date_key IN (20260101, 20260201)

FROM monthly_summary

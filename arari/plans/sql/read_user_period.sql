SELECT id, target_date, user_id, quantity, amount, created FROM user_daily_reports
WHERE target_date BETWEEN DATE '$user_start' AND DATE '$user_end'

WITH p AS (
  SELECT *, CASE WHEN target_date < DATE '2023-02-01' THEN 'p202301'
                 WHEN target_date >= DATE '2024-01-01' THEN 'pmax'
                 ELSE 'p' || strftime(target_date, '%Y%m') END AS partition_name
  FROM user_daily_reports)
SELECT partition_name, CAST(COUNT(*) AS BIGINT) AS row_count, MIN(target_date) AS min_date, MAX(target_date) AS max_date,
       CAST(SUM(quantity) AS BIGINT) AS quantity_total, CAST(SUM(amount) AS BIGINT) AS amount_total
FROM p GROUP BY partition_name

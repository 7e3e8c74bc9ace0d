WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
pts AS (
  SELECT company_id, warehouse_base_id,
         list({'target_date': target_date, 'sales_amount': sales_amount, 'cost_amount': cost_amount,
               'profit_amount': profit_amount, 'profit_margin': profit_margin} ORDER BY target_date) AS points
  FROM ser GROUP BY 1, 2)
SELECT s.company_id, s.company_name, s.warehouse_base_id, s.warehouse_name, p.points, s.max_profit, s.max_date,
       s.min_profit, s.min_date, s.total_profit, s.avg_profit, s.days_count
FROM stats s JOIN pts p USING (company_id, warehouse_base_id)

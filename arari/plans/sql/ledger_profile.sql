SELECT
  (SELECT COUNT(*) FROM sales_daily_reports WHERE target_date >= CAST(DATE '$as_of' - INTERVAL 30 DAY AS DATE)) AS sales_reports_30d,
  (SELECT COUNT(*) FROM cost_daily_reports WHERE target_date >= CAST(DATE '$as_of' - INTERVAL 30 DAY AS DATE)) AS cost_reports_30d,
  (SELECT COUNT(*) FROM sales_daily_reports) AS sales_reports,
  (SELECT COUNT(*) FROM cost_daily_reports) AS cost_reports,
  (SELECT COUNT(*) FROM sales_daily_report_items) AS sales_items,
  (SELECT COUNT(*) FROM cost_daily_report_items) AS cost_items,
  (SELECT COUNT(*) FROM companies) AS companies,
  (SELECT COUNT(*) FROM warehouse_bases) AS warehouses,
  (SELECT MIN(target_date) FROM sales_daily_reports) AS min_sales_date,
  (SELECT MAX(target_date) FROM sales_daily_reports) AS max_sales_date,
  (SELECT COUNT(*) FROM (SELECT DISTINCT company_id, warehouse_base_id FROM sales_daily_reports)) AS sales_org_count

-- Tables settled in order: dimensions, headers against written dimensions, items against written headers.
WITH companies_d AS (SELECT DISTINCT * FROM companies),
companies_w AS (
  SELECT * FROM companies_d x
  WHERE NOT (id IS NULL OR code IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL OR length(code) > 16 OR length(name) > 36)
    AND (SELECT COUNT(*) FROM companies_d y WHERE y.id = x.id) = 1),
warehouse_bases_d AS (SELECT DISTINCT * FROM warehouse_bases),
warehouse_bases_w AS (
  SELECT * FROM warehouse_bases_d x
  WHERE NOT (id IS NULL OR code IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL OR length(code) > 16 OR length(name) > 36)
    AND (SELECT COUNT(*) FROM warehouse_bases_d y WHERE y.id = x.id) = 1),
sales_account_titles_d AS (SELECT DISTINCT * FROM sales_account_titles),
sales_account_titles_w AS (
  SELECT * FROM sales_account_titles_d x
  WHERE NOT (id IS NULL OR code IS NULL OR name IS NULL OR disabled IS NULL OR created_at IS NULL OR updated_at IS NULL OR length(code) > 16 OR length(name) > 32)
    AND (SELECT COUNT(*) FROM sales_account_titles_d y WHERE y.id = x.id) = 1),
cost_account_titles_d AS (SELECT DISTINCT * FROM cost_account_titles),
cost_account_titles_w AS (
  SELECT * FROM cost_account_titles_d x
  WHERE NOT (id IS NULL OR code IS NULL OR name IS NULL OR disabled IS NULL OR created_at IS NULL OR updated_at IS NULL OR length(code) > 16 OR length(name) > 32)
    AND (SELECT COUNT(*) FROM cost_account_titles_d y WHERE y.id = x.id) = 1),
sales_daily_reports_d AS (SELECT DISTINCT * FROM sales_daily_reports),
sales_daily_reports_v AS (
  SELECT * FROM sales_daily_reports_d x
  WHERE NOT (id IS NULL OR company_id IS NULL OR warehouse_base_id IS NULL OR target_date IS NULL OR sales_account_title_id IS NULL OR created_at IS NULL OR updated_at IS NULL)
    AND (SELECT COUNT(*) FROM sales_daily_reports_d y WHERE y.id = x.id) = 1
    AND company_id IN (SELECT id FROM companies_w)
    AND warehouse_base_id IN (SELECT id FROM warehouse_bases_w)
    AND sales_account_title_id IN (SELECT id FROM sales_account_titles_w)),
sales_daily_reports_w AS (
  SELECT * FROM sales_daily_reports_v x
  WHERE x.id = (SELECT MIN(y.id) FROM sales_daily_reports_v y WHERE y.company_id = x.company_id AND y.warehouse_base_id = x.warehouse_base_id
                AND y.target_date = x.target_date AND y.sales_account_title_id = x.sales_account_title_id)),
cost_daily_reports_d AS (SELECT DISTINCT * FROM cost_daily_reports),
cost_daily_reports_v AS (
  SELECT * FROM cost_daily_reports_d x
  WHERE NOT (id IS NULL OR company_id IS NULL OR warehouse_base_id IS NULL OR target_date IS NULL OR cost_account_title_id IS NULL OR created_at IS NULL OR updated_at IS NULL)
    AND (SELECT COUNT(*) FROM cost_daily_reports_d y WHERE y.id = x.id) = 1
    AND company_id IN (SELECT id FROM companies_w)
    AND warehouse_base_id IN (SELECT id FROM warehouse_bases_w)
    AND cost_account_title_id IN (SELECT id FROM cost_account_titles_w)),
cost_daily_reports_w AS (
  SELECT * FROM cost_daily_reports_v x
  WHERE x.id = (SELECT MIN(y.id) FROM cost_daily_reports_v y WHERE y.company_id = x.company_id AND y.warehouse_base_id = x.warehouse_base_id
                AND y.target_date = x.target_date AND y.cost_account_title_id = x.cost_account_title_id)),
sales_daily_report_items_d AS (SELECT DISTINCT * FROM sales_daily_report_items),
sales_daily_report_items_w AS (
  SELECT * FROM sales_daily_report_items_d x
  WHERE NOT (id IS NULL OR sales_daily_report_id IS NULL OR quantity IS NULL OR price IS NULL OR amount IS NULL OR created_at IS NULL OR updated_at IS NULL OR COALESCE(length(size) > 16, FALSE))
    AND (SELECT COUNT(*) FROM sales_daily_report_items_d y WHERE y.id = x.id) = 1
    AND sales_daily_report_id IN (SELECT id FROM sales_daily_reports_w)),
cost_daily_report_items_d AS (SELECT DISTINCT * FROM cost_daily_report_items),
cost_daily_report_items_w AS (
  SELECT * FROM cost_daily_report_items_d x
  WHERE NOT (id IS NULL OR cost_daily_report_id IS NULL OR quantity IS NULL OR cost_price IS NULL OR cost_amount IS NULL OR created_at IS NULL OR updated_at IS NULL OR COALESCE(length(size) > 16, FALSE))
    AND (SELECT COUNT(*) FROM cost_daily_report_items_d y WHERE y.id = x.id) = 1
    AND cost_daily_report_id IN (SELECT id FROM cost_daily_reports_w))
SELECT 'companies' AS table_name, CAST((SELECT COUNT(*) FROM companies) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM companies) - (SELECT COUNT(*) FROM companies_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM companies_d) - (SELECT COUNT(*) FROM companies_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM companies_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'warehouse_bases' AS table_name, CAST((SELECT COUNT(*) FROM warehouse_bases) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM warehouse_bases) - (SELECT COUNT(*) FROM warehouse_bases_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM warehouse_bases_d) - (SELECT COUNT(*) FROM warehouse_bases_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM warehouse_bases_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'sales_account_titles' AS table_name, CAST((SELECT COUNT(*) FROM sales_account_titles) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM sales_account_titles) - (SELECT COUNT(*) FROM sales_account_titles_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM sales_account_titles_d) - (SELECT COUNT(*) FROM sales_account_titles_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM sales_account_titles_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'cost_account_titles' AS table_name, CAST((SELECT COUNT(*) FROM cost_account_titles) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM cost_account_titles) - (SELECT COUNT(*) FROM cost_account_titles_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM cost_account_titles_d) - (SELECT COUNT(*) FROM cost_account_titles_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM cost_account_titles_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'sales_daily_reports' AS table_name, CAST((SELECT COUNT(*) FROM sales_daily_reports) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM sales_daily_reports) - (SELECT COUNT(*) FROM sales_daily_reports_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM sales_daily_reports_d) - (SELECT COUNT(*) FROM sales_daily_reports_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM sales_daily_reports_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'cost_daily_reports' AS table_name, CAST((SELECT COUNT(*) FROM cost_daily_reports) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM cost_daily_reports) - (SELECT COUNT(*) FROM cost_daily_reports_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM cost_daily_reports_d) - (SELECT COUNT(*) FROM cost_daily_reports_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM cost_daily_reports_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'sales_daily_report_items' AS table_name, CAST((SELECT COUNT(*) FROM sales_daily_report_items) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM sales_daily_report_items) - (SELECT COUNT(*) FROM sales_daily_report_items_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM sales_daily_report_items_d) - (SELECT COUNT(*) FROM sales_daily_report_items_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM sales_daily_report_items_w) AS BIGINT) AS rows_written
UNION ALL
SELECT 'cost_daily_report_items' AS table_name, CAST((SELECT COUNT(*) FROM cost_daily_report_items) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM cost_daily_report_items) - (SELECT COUNT(*) FROM cost_daily_report_items_d) AS BIGINT) AS rows_duplicate, CAST((SELECT COUNT(*) FROM cost_daily_report_items_d) - (SELECT COUNT(*) FROM cost_daily_report_items_w) AS BIGINT) AS rows_quarantined, CAST((SELECT COUNT(*) FROM cost_daily_report_items_w) AS BIGINT) AS rows_written

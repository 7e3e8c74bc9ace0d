WITH d AS (SELECT id FROM sales_daily_reports WHERE target_date BETWEEN DATE '$change_start' AND DATE '$change_end')
SELECT CAST((SELECT COUNT(*) FROM d) AS BIGINT) AS headers_deleted,
       CAST((SELECT COUNT(*) FROM sales_daily_report_items WHERE sales_daily_report_id IN (SELECT id FROM d)) AS BIGINT) AS items_deleted,
       CAST((SELECT COUNT(*) FROM sales_daily_reports) - (SELECT COUNT(*) FROM d) AS BIGINT) AS headers_left,
       CAST((SELECT COUNT(*) FROM sales_daily_report_items WHERE sales_daily_report_id IS NULL
             OR sales_daily_report_id NOT IN (SELECT id FROM d)) AS BIGINT) AS items_left

WITH $titled,
c AS (SELECT month, company_id, warehouse_base_id, title_code, SUM(cost) AS cost, COUNT(DISTINCT target_date) AS days
      FROM titled WHERE side = 'cost' AND title_code IN (SELECT lower(code) FROM sales_account_titles) GROUP BY 1, 2, 3, 4)
SELECT c.month, c.company_id, co.name, c.warehouse_base_id, wb.name, c.title_code, CAST(c.cost AS DECIMAL(23,3)), c.days
FROM c JOIN companies co ON co.id = c.company_id JOIN warehouse_bases wb ON wb.id = c.warehouse_base_id
WHERE c.cost > 0 AND NOT EXISTS (
  SELECT 1 FROM titled t WHERE t.side = 'sales' AND t.month = c.month AND t.company_id = c.company_id
    AND t.warehouse_base_id = c.warehouse_base_id AND t.title_code = c.title_code)

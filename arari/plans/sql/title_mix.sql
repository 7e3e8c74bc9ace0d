WITH $titled,
g AS (SELECT month, company_id, warehouse_base_id, title_code, SUM(sales) AS s, SUM(cost) AS c FROM titled GROUP BY 1, 2, 3, 4),
whole AS (SELECT month, company_id, warehouse_base_id, SUM(sales) AS s, SUM(cost) AS c FROM titled GROUP BY 1, 2, 3)
SELECT g.month, g.company_id, co.name, g.warehouse_base_id, wb.name, g.title_code, CAST(g.s AS DECIMAL(23,3)), CAST(g.c AS DECIMAL(23,3)),
       CAST(g.s - g.c AS DECIMAL(24,3)), CAST(g.s AS DOUBLE) / NULLIF(CAST(w.s AS DOUBLE), 0), CAST(g.c AS DOUBLE) / NULLIF(CAST(w.c AS DOUBLE), 0)
FROM g JOIN whole w USING (month, company_id, warehouse_base_id)
JOIN companies co ON co.id = g.company_id JOIN warehouse_bases wb ON wb.id = g.warehouse_base_id

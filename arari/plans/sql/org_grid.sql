SELECT c.id AS company_id, c.name AS company_name, w.id AS warehouse_base_id, w.name AS warehouse_name
FROM companies c CROSS JOIN warehouse_bases w

SELECT id, code, name FROM companies ORDER BY id

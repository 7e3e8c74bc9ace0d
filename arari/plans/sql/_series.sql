-- Gap-filled series over [params.lo, params.hi] (needs odn) and per-organisation statistics.
orgs AS (SELECT DISTINCT company_id, company_name, warehouse_base_id, warehouse_name FROM odn),
days AS (SELECT CAST(d AS DATE) AS target_date
         FROM generate_series((SELECT lo FROM params), (SELECT hi FROM params), INTERVAL 1 DAY) g(d)),
ser AS (
  SELECT o.company_id, o.company_name, o.warehouse_base_id, o.warehouse_name, d.target_date,
         CAST(COALESCE(x.sales_amount, 0) AS DECIMAL(23,3)) AS sales_amount,
         CAST(COALESCE(x.cost_amount, 0) AS DECIMAL(23,3)) AS cost_amount,
         CAST(COALESCE(x.profit_amount, 0) AS DECIMAL(24,3)) AS profit_amount,
         COALESCE(x.profit_margin, 0.0) AS profit_margin,
         x.company_id IS NULL AS filled
  FROM orgs o CROSS JOIN days d
  LEFT JOIN odn x ON x.company_id = o.company_id AND x.warehouse_base_id = o.warehouse_base_id
                 AND x.target_date = d.target_date),
st AS (
  SELECT company_id, company_name, warehouse_base_id, warehouse_name,
         MAX(profit_amount) AS max_profit,
         MIN(profit_amount) AS min_profit,
         CAST(SUM(profit_amount) AS DECIMAL(34,3)) AS total_profit,
         CAST(COUNT(*) AS INTEGER) AS days_count
  FROM ser GROUP BY 1, 2, 3, 4),
stats AS (
  SELECT st.company_id, st.company_name, st.warehouse_base_id, st.warehouse_name,
         st.max_profit,
         (SELECT MIN(target_date) FROM ser x WHERE x.company_id = st.company_id
            AND x.warehouse_base_id = st.warehouse_base_id AND x.profit_amount = st.max_profit) AS max_date,
         st.min_profit,
         (SELECT MIN(target_date) FROM ser x WHERE x.company_id = st.company_id
            AND x.warehouse_base_id = st.warehouse_base_id AND x.profit_amount = st.min_profit) AS min_date,
         st.total_profit,
         CAST(st.total_profit AS DOUBLE) / st.days_count AS avg_profit,
         st.days_count
  FROM st)

SELECT t.k AS lookup_key, m.id, m.icol, m.v16col, m.v64col, m.v255col, m.v256col
FROM range(1, 10000) t(k)
JOIN sample_rows r ON r.icol = t.k
JOIN sample_matches m ON m.icol = t.k

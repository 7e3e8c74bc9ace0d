SELECT k AS lookup_key, r.id, r.icol, r.v16col, r.v64col, r.v255col, r.v256col
FROM sample_rows r JOIN range(1, 10000) t(k) ON r.icol = t.k

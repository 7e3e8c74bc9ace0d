SELECT m.icol AS lookup_key, m.id, m.icol, m.v16col, m.v64col, m.v255col, m.v256col,
       (SELECT count(*) FROM sample_rows r WHERE r.icol = m.icol) AS match_count
FROM sample_matches m
WHERE m.icol BETWEEN 1 AND 9999 AND m.icol IN (SELECT icol FROM sample_rows)

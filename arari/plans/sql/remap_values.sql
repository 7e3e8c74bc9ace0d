SELECT id, CASE WHEN icol BETWEEN 1 AND 99999 THEN icol + 100000 ELSE icol END AS icol,
       v16col, v64col, v255col, v256col
FROM sample_rows

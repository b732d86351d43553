WITH
-- include network_lines
SELECT file_id, n_headers, n AS n_vertices,
       if(n IS NULL, NULL, count(DISTINCT id) FILTER (id BETWEEN 1 AND n)) AS n_declared,
       n - n_declared AS n_implicit
FROM counts LEFT JOIN declared USING (file_id) GROUP BY file_id, n_headers, n

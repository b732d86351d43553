WITH
-- include network_lines
SELECT file_id, id, count(*) AS n_declarations, count(DISTINCT name) AS n_names,
       arg_min(name, pos) AS first_name, arg_max(name, pos) AS last_name
FROM declared GROUP BY ALL HAVING n_declarations > 1

WITH
-- include network_lines
, uses AS (
    SELECT file_id, id, 'vertex' AS shape FROM declared
    UNION ALL
    SELECT file_id, unnest([src, dst]), shape FROM raw_edges
)
SELECT file_id, id, n AS n_vertices, count(*) FILTER (shape = 'vertex') AS n_declarations,
       count(*) FILTER (shape = 'pair') AS n_pair_ends,
       count(*) FILTER (shape = 'list') AS n_list_ends
FROM uses JOIN counts USING (file_id)
WHERE n IS NOT NULL AND id NOT BETWEEN 1 AND n GROUP BY ALL

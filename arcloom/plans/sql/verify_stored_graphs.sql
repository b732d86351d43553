WITH
-- include stored_tables
,
ids AS (SELECT DISTINCT table_id, id FROM store_vertices),
dangling AS (
    SELECT manifest_id, count(*) AS n
    FROM checked JOIN store_edges e ON e.table_id = edge_table
    LEFT JOIN ids s ON s.table_id = vertex_table AND s.id = src
    LEFT JOIN ids d ON d.table_id = vertex_table AND d.id = dst
    WHERE src IS DISTINCT FROM s.id OR dst IS DISTINCT FROM d.id
    GROUP BY ALL
)
SELECT manifest_id, file_id, vertex_status, edge_status, n_vertices, n_gaps, n_bad_vertices,
       n_edges, n_bad_edges,
       if(vertex_status = 'OK' AND edge_status = 'OK', coalesce(n, 0), NULL) AS n_dangling, intact
FROM checked LEFT JOIN dangling USING (manifest_id)

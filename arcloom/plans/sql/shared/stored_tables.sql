-- include manifest_catalogue
,
described AS (
    SELECT table_id, path, fields IS NOT NULL AS readable,
           list_sort([[f.name, f.type] FOR f IN fields])::VARCHAR AS shape
    FROM store_tables
),
vertex_rows AS (
    SELECT *, id IS NULL OR name IS NULL OR module IS NULL OR id < 1
              OR count(*) OVER (PARTITION BY table_id, id) > 1 AS bad
    FROM store_vertices
),
edge_rows AS (
    SELECT *, src IS NULL OR dst IS NULL OR exitw IS NULL OR NOT isfinite(exitw) OR exitw < 0
              OR count(*) OVER (PARTITION BY table_id, src, dst) > 1 AS bad
    FROM store_edges
),
followed AS (
    SELECT manifest_id, file_id, v.table_id AS vertex_table, e.table_id AS edge_table,
           CASE WHEN v.path IS NULL THEN 'MISSING' WHEN NOT v.readable THEN 'UNREADABLE'
                WHEN v.shape = '[[id, bigint], [module, bigint], [name, string]]' THEN 'OK'
                ELSE 'WRONG_SCHEMA' END AS vertex_status,
           CASE WHEN e.path IS NULL THEN 'MISSING' WHEN NOT e.readable THEN 'UNREADABLE'
                WHEN e.shape = '[[dst, bigint], [exitw, double], [src, bigint]]' THEN 'OK'
                ELSE 'WRONG_SCHEMA' END AS edge_status
    FROM catalogue
    LEFT JOIN described v ON v.path = vertex_path
    LEFT JOIN described e ON e.path = edge_path
    WHERE complete
),
checked AS (
    SELECT *, coalesce(n_gaps = 0 AND n_bad_vertices = 0 AND n_bad_edges = 0, false) AS intact
    FROM (
        SELECT followed.*,
               if(vertex_status = 'OK', v.largest, NULL) AS n_vertices,
               if(vertex_status = 'OK', v.largest - v.n_ids, NULL) AS n_gaps,
               if(vertex_status = 'OK', v.n_bad, NULL) AS n_bad_vertices,
               if(edge_status = 'OK', e.n, NULL) AS n_edges,
               if(edge_status = 'OK', e.n_bad, NULL) AS n_bad_edges
        FROM followed,
        LATERAL (
            SELECT greatest(max(id), 0) AS largest, count(DISTINCT id) FILTER (id > 0) AS n_ids,
                   count(*) FILTER (bad) AS n_bad
            FROM vertex_rows WHERE table_id = vertex_table) v,
        LATERAL (
            SELECT count(*) AS n, count(*) FILTER (bad) AS n_bad
            FROM edge_rows WHERE table_id = edge_table) e
    )
)

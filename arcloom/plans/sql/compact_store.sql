WITH
-- include stored_tables
,
chosen AS (
    SELECT checked.* FROM checked JOIN manifests USING (manifest_id)
    WHERE intact
    QUALIFY row_number() OVER (
        PARTITION BY checked.file_id ORDER BY written_at DESC, manifest_id DESC) = 1
)
SELECT file_id, manifest_id, 'vertex' AS kind, id, module AS ref_id, name, NULL::DOUBLE AS exitw
FROM chosen JOIN store_vertices ON table_id = vertex_table
UNION ALL
SELECT file_id, manifest_id, 'edge', src, dst, NULL, exitw
FROM chosen JOIN store_edges ON table_id = edge_table

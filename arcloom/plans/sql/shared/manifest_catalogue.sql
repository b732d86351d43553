objects AS (SELECT *, if(json_valid(body), body, '{}')::JSON AS fields FROM manifests),
catalogue AS (
    SELECT manifest_id, file_id,
           coalesce(
               json_type(fields, 'Vertex File') = 'VARCHAR' AND (fields ->> 'Vertex File') <> ''
               AND json_type(fields, 'Edge File') = 'VARCHAR' AND (fields ->> 'Edge File') <> '',
               false) AS complete,
           if(complete, fields ->> 'Vertex File', NULL) AS vertex_path,
           if(complete, fields ->> 'Edge File', NULL) AS edge_path,
           row_number() OVER (PARTITION BY file_id ORDER BY written_at DESC, manifest_id DESC) = 1
               AS is_current
    FROM objects
)

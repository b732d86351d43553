WITH latest AS (
    FROM vertex_edits WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
),
gone AS (SELECT id FROM latest WHERE removed),
ends AS (
    SELECT unnest(list_distinct([src, dst])) AS id FROM graph_edges
    WHERE src NOT IN (FROM gone) AND dst NOT IN (FROM gone)
),
vertices AS (
    SELECT id, name, module, 'unchanged' AS status FROM graph_vertices ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, coalesce(name, id::VARCHAR), coalesce(module, id),
           if(id IN (SELECT id FROM graph_vertices), 'updated', 'inserted')
    FROM latest WHERE NOT removed
)
SELECT id, name, module, (SELECT count(*) FROM ends WHERE id = v.id) AS n_edges, status
FROM vertices v

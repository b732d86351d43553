WITH latest AS (
    FROM vertex_edits WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
),
members AS (
    SELECT module, true AS at_start FROM graph_vertices
    UNION ALL
    SELECT module, false FROM graph_vertices ANTI JOIN latest USING (id)
    UNION ALL
    SELECT coalesce(module, id), false FROM latest WHERE NOT removed
)
SELECT module, count(*) FILTER (at_start) AS n_before, count(*) FILTER (NOT at_start) AS n_after
FROM members GROUP BY module

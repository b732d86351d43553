WITH
-- include stored_graph
, ends AS (
    SELECT unnest(list_distinct([src, dst])) AS id FROM graph_edges ANTI JOIN sound USING (src, dst)
),
ids AS (SELECT id FROM graph_vertices UNION SELECT unnest([src, dst]) FROM graph_edges)
SELECT id, coalesce(v.name, id::VARCHAR) AS name, coalesce(v.module, id) AS module,
       v.name IS NULL AS added, (SELECT count(*) FROM ends WHERE id = ids.id) AS n_dangling
FROM ids LEFT JOIN graph_vertices v USING (id)

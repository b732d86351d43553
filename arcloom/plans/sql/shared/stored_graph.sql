sound AS (
    FROM graph_edges
    WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)
),
proper AS (FROM sound WHERE src <> dst),
neighbours AS (SELECT src, dst FROM proper UNION SELECT dst, src FROM proper),
degrees AS (
    SELECT id, count(dst) AS degree FROM graph_vertices LEFT JOIN neighbours ON id = src GROUP BY id
),
starts AS (SELECT id FROM landmarks SEMI JOIN graph_vertices USING (id))

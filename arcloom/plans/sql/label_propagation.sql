WITH RECURSIVE
-- include stored_graph
, voters AS (FROM neighbours UNION ALL SELECT id, id FROM graph_vertices),
votes AS (
    SELECT 0 AS step, id, id AS module FROM graph_vertices
    UNION ALL
    SELECT step + 1, dst, arg_max(module, (n, module))
    FROM (
        SELECT step, dst, module, count(*) AS n
        FROM votes JOIN voters ON src = id WHERE step < 5 GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT id, module, count(*) OVER (PARTITION BY module) AS n_vertices FROM votes WHERE step = 5

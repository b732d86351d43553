WITH flows AS (
    SELECT s.module AS a, d.module AS b, exitw
    FROM graph_edges JOIN graph_vertices s ON s.id = src JOIN graph_vertices d ON d.id = dst
),
sizes AS (SELECT module, count(*) AS n_vertices FROM graph_vertices GROUP BY module),
weights AS (
    SELECT *,
           coalesce((SELECT sum(exitw) FROM flows WHERE a = module AND a = b), 0) AS inner_weight,
           coalesce((SELECT sum(exitw) FROM flows WHERE a = module AND a <> b), 0) AS out_weight,
           coalesce((SELECT sum(exitw) FROM flows WHERE b = module AND a <> b), 0) AS in_weight,
           (SELECT nullif(sum(exitw), 0) FROM flows) AS w
    FROM sizes
)
SELECT * EXCLUDE (w), out_weight / nullif(inner_weight + out_weight, 0) AS exit_share,
       inner_weight / w - (inner_weight + out_weight) * (inner_weight + in_weight) / (w * w)
           AS modularity
FROM weights

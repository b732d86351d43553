WITH RECURSIVE
-- include stored_graph
, steps AS (
    SELECT src, dst, exitw / sum(exitw) OVER (PARTITION BY src) AS p FROM sound WHERE exitw > 0
),
-- A move to null is a return to the landmark.
moves AS (
    SELECT src, dst, 0.85 * p AS p FROM steps
    UNION ALL
    SELECT id, NULL, if(id IN (SELECT src FROM steps), 0.15, 1) FROM graph_vertices
),
walk AS (
    SELECT 0 AS step, id AS landmark, id, 1::DOUBLE AS score FROM starts
    UNION ALL
    SELECT step + 1, landmark, coalesce(dst, landmark), sum(score * p)
    FROM walk JOIN moves ON src = id WHERE step < 20 GROUP BY ALL
)
SELECT landmark, id, score FROM walk WHERE step = 20

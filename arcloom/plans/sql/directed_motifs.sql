WITH
-- include stored_graph
, paths AS (
    SELECT x.src AS a, x.dst AS b, y.dst AS c, least(x.exitw, y.exitw) AS weakest
    FROM proper x JOIN proper y ON y.src = x.dst
)
SELECT 'cycle' AS motif, a, b, c, least(weakest, exitw) AS min_exitw
FROM paths JOIN proper ON src = c AND dst = a WHERE a < b AND a < c
UNION ALL
SELECT 'feed_forward', a, b, c, least(weakest, exitw) FROM paths JOIN proper ON src = a AND dst = c

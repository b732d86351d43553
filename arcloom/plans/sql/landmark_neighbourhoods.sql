WITH RECURSIVE
-- include stored_graph
, walks AS (
    SELECT id AS landmark, id, 0 AS hops FROM starts
    UNION
    SELECT landmark, dst, hops + 1 FROM walks JOIN neighbours ON src = id WHERE hops < 2
),
near AS (SELECT landmark, id, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT s.landmark, src, dst, exitw, s.hops AS src_hops, d.hops AS dst_hops
FROM sound JOIN near s ON s.id = src JOIN near d ON d.id = dst AND d.landmark = s.landmark

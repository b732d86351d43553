WITH judged AS (
    SELECT DISTINCT *, CASE
        WHEN src IS NULL OR dst IS NULL OR NOT isfinite(weight) THEN 'BAD_EDGE'
        WHEN weight < 0 THEN 'NEGATIVE_WEIGHT'
        WHEN src NOT IN (SELECT id FROM graph_vertices)
            OR dst NOT IN (SELECT id FROM graph_vertices) THEN 'ENDPOINT_RANGE'
        ELSE 'ACCEPTED' END AS verdict
    FROM link_feed
)
SELECT event_id, src, dst, verdict, if(verdict = 'ACCEPTED', coalesce(weight, 1), NULL) AS exitw
FROM judged

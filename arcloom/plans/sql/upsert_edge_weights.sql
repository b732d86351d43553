WITH
-- include usable_events
, traffic AS (SELECT src, dst, sum(exitw) AS added, count(*) AS n FROM usable GROUP BY ALL)
SELECT src, dst, coalesce(e.exitw, 0) + coalesce(added, 0) AS exitw, coalesce(n, 0) AS n_events,
       CASE WHEN e.exitw IS NULL THEN 'inserted' WHEN n IS NULL THEN 'unchanged'
            ELSE 'updated' END AS status
FROM graph_edges e FULL JOIN traffic USING (src, dst)

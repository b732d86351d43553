WITH
-- include network_lines
, firsts AS (SELECT file_id, min(pos) AS pos, true AS is_first FROM declared GROUP BY file_id, id),
tallies AS (
    SELECT file_id, n, count(*) FILTER (is_first AND fault IS NULL) AS n_declared,
           count(*) FILTER (kind IN ('header', 'data') AND (
               n IS NULL OR fault IS NOT NULL OR (kind = 'data' AND shape IS NULL)
               OR (shape = 'vertex' AND is_first IS NULL))) AS n_quarantined
    FROM parsed LEFT JOIN firsts USING (file_id, pos) GROUP BY ALL
),
kept AS (
    SELECT file_id, count(DISTINCT (src, dst)) AS n_edges, sum(exitw) AS total_weight
    FROM raw_edges WHERE fault IS NULL GROUP BY ALL
)
SELECT file_id, n AS n_vertices, if(n IS NULL, NULL, n_declared) AS n_declared,
       if(n IS NULL, NULL, coalesce(n_edges, 0)) AS n_edges,
       if(n IS NULL, NULL, coalesce(total_weight, 0)) AS total_weight, n_quarantined
FROM tallies LEFT JOIN kept USING (file_id)

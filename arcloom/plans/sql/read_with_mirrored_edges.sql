WITH
-- include network_lines
, both_ways AS (
    SELECT file_id, src, dst, exitw FROM raw_edges
    UNION ALL
    SELECT file_id, dst, src, exitw FROM raw_edges WHERE section LIKE 'edges%' AND src <> dst
)
SELECT file_id, src, dst, sum(exitw) AS exitw
FROM both_ways SEMI JOIN valid USING (file_id) GROUP BY ALL

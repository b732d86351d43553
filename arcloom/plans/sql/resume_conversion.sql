WITH
-- include network_lines
,
-- include manifest_catalogue
, published AS (SELECT file_id, true AS skip FROM catalogue WHERE is_current AND complete)
SELECT file_id,
       CASE WHEN skip THEN 'skipped' WHEN n_vertices IS NULL THEN 'rejected' ELSE 'converted' END
           AS action,
       n_vertices, n_edges, total_weight
FROM net_files
LEFT JOIN published USING (file_id)
LEFT JOIN (FROM totals ANTI JOIN published USING (file_id)) USING (file_id)

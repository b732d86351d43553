WITH
-- include network_lines
, named AS (
    SELECT *, dense_rank() OVER (ORDER BY encode(name)) AS merged
    FROM declared SEMI JOIN valid USING (file_id) WHERE name <> ''
)
SELECT s.merged AS src, d.merged AS dst, s.name AS src_name, d.name AS dst_name,
       sum(exitw) AS exitw, count(DISTINCT e.file_id) AS n_files
FROM edges e
JOIN named s ON s.file_id = e.file_id AND s.id = e.src
JOIN named d ON d.file_id = e.file_id AND d.id = e.dst
GROUP BY ALL

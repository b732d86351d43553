WITH
-- include network_lines
, contents AS (
    SELECT file_id,
           (SELECT list(name ORDER BY id) FROM vertices WHERE file_id = v.file_id) AS names,
           (SELECT list((src, dst, round(exitw, 6)) ORDER BY src, dst)
            FROM edges WHERE file_id = v.file_id) AS links
    FROM valid v
)
SELECT file_id, min(file_id) OVER same AS first_file_id, count(*) OVER same AS n_copies
FROM contents WINDOW same AS (PARTITION BY names, links)

WITH
-- include network_lines
SELECT file_id, src, dst, count(*) AS mentions, count(DISTINCT section_no) AS n_sections,
       sum(exitw) AS exitw, min(exitw) AS min_weight, max(exitw) AS max_weight
FROM raw_edges GROUP BY ALL HAVING mentions > 1

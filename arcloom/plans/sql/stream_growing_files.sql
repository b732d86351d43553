WITH
-- include network_lines
, sections AS (
    SELECT file_id, section_no, header_pos, section, count(shape) AS n_lines,
           count(*) FILTER (NOT well_formed) AS n_malformed
    FROM shaped WHERE section IN ('arcs', 'edges', 'arcslist', 'edgeslist') GROUP BY ALL
)
SELECT file_id, header_pos, section, n_lines, n_malformed, count(src) AS n_edges,
       coalesce(sum(exitw), 0) AS total_weight
FROM sections LEFT JOIN raw_edges USING (file_id, section_no, section) GROUP BY ALL

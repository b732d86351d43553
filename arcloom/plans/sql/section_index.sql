WITH
-- include network_lines
SELECT file_id, section_no, header_pos AS pos,
       lead(header_pos) OVER (PARTITION BY file_id ORDER BY header_pos) AS next_pos,
       section, section IN ('vertices', 'arcs', 'edges', 'arcslist', 'edgeslist') AS known,
       count(*) FILTER (kind = 'data') AS n_data_lines,
       count(*) FILTER (kind IN ('comment', 'blank')) AS n_skipped
FROM located WHERE section_no > 0 GROUP BY file_id, section_no, header_pos, section

WITH
-- include network_lines
SELECT file_id, pos, item_no, section, src, dst, exitw, weighted FROM raw_edges

WITH
-- include network_lines
SELECT file_id, pos, section, src, dst, exitw FROM raw_edges WHERE shape = 'list'

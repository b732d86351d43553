WITH
-- include network_lines
SELECT file_id, 'vertex' AS kind, id, module AS ref_id, name, NULL::DOUBLE AS exitw FROM vertices
UNION ALL
SELECT file_id, 'edge', src, dst, NULL, exitw FROM edges

SELECT 'vertex' AS kind, id, module AS ref_id, name, NULL::DOUBLE AS exitw FROM graph_vertices
UNION ALL
SELECT 'edge', src, dst, NULL, exitw FROM graph_edges

SELECT s.module AS src_module, d.module AS dst_module, count(*) AS n_edges, sum(exitw) AS exitw
FROM graph_edges JOIN graph_vertices s ON s.id = src JOIN graph_vertices d ON d.id = dst
GROUP BY ALL

SELECT src, count(*) AS n_targets, src || ' ' || string_agg(dst, ' ' ORDER BY dst) AS text
FROM graph_edges GROUP BY src

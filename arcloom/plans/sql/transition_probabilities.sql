WITH
-- include stored_graph
SELECT src, dst, exitw, sum(exitw) OVER (PARTITION BY src) AS out_weight,
       exitw / nullif(out_weight, 0) AS probability
FROM sound

WITH
-- include stored_graph
, cited AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM proper)
SELECT a.dst AS lo, b.dst AS hi, count(*) AS n_sources, sum(a.exitw * b.exitw) AS weight,
       n_sources / sqrt(a.n * b.n) AS cosine
FROM cited a JOIN cited b ON a.src = b.src AND a.dst < b.dst GROUP BY lo, hi, a.n, b.n

WITH
-- include stored_graph
, sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM proper)
SELECT a.src AS lo, b.src AS hi, count(*) AS n_common, n_common / (a.n + b.n - n_common) AS jaccard
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY lo, hi, a.n, b.n HAVING n_common >= 4 AND jaccard >= 0.5

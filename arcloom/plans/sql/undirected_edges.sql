WITH up AS (SELECT src AS lo, dst AS hi, exitw AS forward_weight FROM graph_edges WHERE src <= dst),
down AS (SELECT dst AS lo, src AS hi, exitw AS backward_weight FROM graph_edges WHERE src > dst)
SELECT lo, hi, forward_weight, backward_weight,
       coalesce(forward_weight, 0) + coalesce(backward_weight, 0) AS weight,
       forward_weight + backward_weight IS NOT NULL AS mutual
FROM up FULL JOIN down USING (lo, hi)

WITH
-- include triangles
, sides AS (SELECT unnest([x, x, y]) AS lo, unnest([y, z, z]) AS hi, 1 AS found FROM triangles)
SELECT lo, hi, count(found) AS n_common, a.degree + b.degree - 2 - n_common AS n_either,
       n_common / nullif(n_either, 0) AS overlap
FROM links LEFT JOIN sides USING (lo, hi) JOIN degrees a ON a.id = lo JOIN degrees b ON b.id = hi
GROUP BY lo, hi, a.degree, b.degree

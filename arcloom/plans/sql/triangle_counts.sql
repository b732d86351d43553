WITH
-- include triangles
, corners AS (SELECT unnest([x, y, z]) AS corner FROM triangles)
SELECT id, degree, count(corner) AS n_triangles,
       if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering
FROM degrees LEFT JOIN corners ON corner = id GROUP BY id, degree

WITH
-- include stored_graph
, around AS (
    SELECT s.degree, avg(d.degree) AS mean_neighbour_degree
    FROM neighbours JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst GROUP BY ALL
),
frequencies AS (SELECT degree, count(*) AS n_vertices FROM degrees GROUP BY degree)
SELECT degree, n_vertices,
       (SELECT avg((d.degree >= f.degree)::INT) FROM degrees d) AS share_at_least,
       mean_neighbour_degree
FROM frequencies f LEFT JOIN around USING (degree)

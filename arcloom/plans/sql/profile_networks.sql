WITH
-- include network_lines
, inside AS (
    FROM edges JOIN valid USING (file_id) WHERE src BETWEEN 1 AND n AND dst BETWEEN 1 AND n
),
proper AS (SELECT file_id, src, dst FROM inside WHERE src <> dst),
returned AS (FROM proper INTERSECT SELECT file_id, dst, src FROM proper),
in_degrees AS (SELECT file_id, count(*) AS degree FROM proper GROUP BY file_id, dst),
touched AS (SELECT file_id, src FROM proper UNION SELECT file_id, dst FROM proper)
SELECT t.*,
       n_edges - (SELECT count(*) FROM inside WHERE file_id = t.file_id) AS n_dangling,
       (SELECT count(*) FROM inside WHERE file_id = t.file_id AND src = dst) AS n_loops,
       (SELECT count(*) FROM returned WHERE file_id = t.file_id) AS n_reciprocal,
       coalesce((SELECT max(degree) FROM in_degrees WHERE file_id = t.file_id), 0) AS max_in_degree,
       n_vertices - (SELECT count(*) FROM touched WHERE file_id = t.file_id) AS n_isolated,
       (SELECT count(*) FROM proper WHERE file_id = t.file_id)
           / nullif(n_vertices::DOUBLE * (n_vertices - 1), 0) AS density
FROM totals t

WITH
-- include stored_graph
, sides AS (
    SELECT src AS id, 'out' AS direction, dst AS other_id, exitw FROM proper
    UNION ALL
    SELECT dst, 'in', src, exitw FROM proper
)
SELECT s.id, direction,
       row_number() OVER (PARTITION BY s.id, direction ORDER BY exitw DESC, other_id)::INT AS place,
       other_id, name AS other_name, exitw
FROM sides s JOIN graph_vertices v ON v.id = other_id QUALIFY place <= 3

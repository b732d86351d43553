WITH members AS (
    SELECT id, topic, row_number() OVER (PARTITION BY topic ORDER BY id) AS number
    FROM vertex_labels SEMI JOIN graph_vertices USING (id) WHERE topic IS NOT NULL
)
SELECT s.topic, s.number AS src, d.number AS dst, e.src AS old_src, e.dst AS old_dst, exitw
FROM graph_edges e JOIN members s ON s.id = e.src JOIN members d ON d.id = e.dst
WHERE s.topic = d.topic

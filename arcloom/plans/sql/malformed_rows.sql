WITH
-- include network_lines
SELECT * FROM violations WHERE code IN ('BAD_VERTEX_COUNT', 'BAD_VERTEX', 'BAD_EDGE')

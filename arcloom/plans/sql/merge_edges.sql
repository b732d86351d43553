WITH
-- include network_lines
SELECT * FROM edges

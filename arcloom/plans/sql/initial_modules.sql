WITH
-- include network_lines
SELECT * FROM vertices

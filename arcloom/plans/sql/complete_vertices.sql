WITH
-- include network_lines
SELECT file_id, id, name FROM vertices

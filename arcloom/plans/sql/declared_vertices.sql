WITH
-- include network_lines
SELECT file_id, pos, id, name FROM declared

WITH
-- include network_lines
SELECT file_id, pos, text FROM kinds WHERE kind IN ('header', 'data')

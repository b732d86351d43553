WITH
-- include network_lines
SELECT file_id, pos, keyword AS section, text FROM kinds WHERE kind = 'header'

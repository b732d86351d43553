WITH
-- include network_lines
SELECT file_id, pos, text, section, header_pos FROM located WHERE kind = 'data'

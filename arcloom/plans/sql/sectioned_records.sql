WITH
-- include network_lines
SELECT file_id, line_no, record_no, section, header_line_no, text FROM located WHERE kind = 'data'

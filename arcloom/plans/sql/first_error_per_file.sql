WITH
-- include network_lines
SELECT file_id, code, line_no, record_no, text, vertex_id FROM first_errors

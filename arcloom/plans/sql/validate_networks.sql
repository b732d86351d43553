WITH
-- include network_lines
SELECT file_id, line_no, code, severity, vertex_id FROM violations

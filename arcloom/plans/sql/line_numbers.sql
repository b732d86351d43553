WITH
-- include network_lines
SELECT file_id, pos, text, line_no, record_no FROM numbered

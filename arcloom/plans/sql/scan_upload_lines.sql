WITH
-- include upload_lines
SELECT file_id AS upload_id, pos AS line_no, if(utf8, text, NULL) AS text, n_bytes FROM lines

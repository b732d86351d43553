WITH
-- include network_lines
SELECT file_id, n_headers, n AS n_vertices FROM counts

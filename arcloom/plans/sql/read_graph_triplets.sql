WITH
-- include network_lines
SELECT e.*, s.name AS src_name, d.name AS dst_name
FROM edges e
LEFT JOIN vertices s ON s.file_id = e.file_id AND s.id = e.src
LEFT JOIN vertices d ON d.file_id = e.file_id AND d.id = e.dst

lines AS (SELECT file_id, pos, text, true AS utf8 FROM net_lines),
all_files AS (SELECT file_id FROM net_lines UNION SELECT file_id FROM net_files),
-- include parsed_networks

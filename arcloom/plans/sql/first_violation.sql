WITH
-- include network_lines
SELECT * EXCLUDE (severity) FROM first_errors

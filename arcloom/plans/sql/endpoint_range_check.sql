WITH
-- include network_lines
SELECT * FROM violations WHERE code = 'ENDPOINT_RANGE'

WITH
-- include network_lines
, newest AS (
    SELECT network, arg_max(file_id, (coalesce(exported_at, received_at), file_id)) AS file_id
    FROM net_files SEMI JOIN valid USING (file_id) WHERE network IS NOT NULL GROUP BY network
)
SELECT network, src, dst, file_id, exitw FROM newest JOIN edges USING (file_id)

WITH
-- include upload_lines
, newest AS (
    SELECT path, arg_max(upload_id, (received_at, upload_id)) AS upload_id
    FROM uploads SEMI JOIN valid ON file_id = upload_id GROUP BY path
)
SELECT path, src, dst, upload_id, exitw FROM newest JOIN edges ON file_id = upload_id

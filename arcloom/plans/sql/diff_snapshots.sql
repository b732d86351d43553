WITH
-- include network_lines
, steps AS (
    SELECT network, file_id, lag(file_id) OVER (
        PARTITION BY network ORDER BY coalesce(exported_at, received_at), file_id) AS prev_file_id
    FROM net_files SEMI JOIN valid USING (file_id)
    WHERE network IS NOT NULL QUALIFY prev_file_id IS NOT NULL
),
earlier AS (
    SELECT s.*, src, dst, exitw AS old_exitw FROM steps s JOIN edges e ON e.file_id = prev_file_id
),
later AS (SELECT s.*, src, dst, exitw AS new_exitw FROM steps s JOIN edges USING (file_id))
SELECT network, file_id, prev_file_id, src, dst,
       CASE WHEN old_exitw IS NULL THEN 'added' WHEN new_exitw IS NULL THEN 'removed'
            ELSE 'reweighted' END AS change,
       old_exitw, new_exitw
FROM earlier FULL JOIN later USING (network, file_id, prev_file_id, src, dst)
WHERE coalesce(abs(old_exitw - new_exitw) > 1e-9 * greatest(old_exitw, new_exitw), true)

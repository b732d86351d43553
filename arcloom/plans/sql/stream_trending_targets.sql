WITH
-- include usable_events
, windows AS (
    SELECT to_timestamp((floor(epoch(event_at) / 21600) - unnest(range(4))) * 21600)
               AS window_start,
           dst, exitw
    FROM usable
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, dst)::INT AS place,
       dst, count(*) AS n_events, sum(exitw) AS exitw
FROM windows GROUP BY window_start, dst QUALIFY place <= 10

WITH
-- include usable_events
SELECT src, dst, sum(exitw) AS exitw, count(*) AS n_events,
       min(event_at) AS first_at, max(event_at) AS last_at
FROM usable GROUP BY ALL

WITH
-- include usable_events
SELECT make_timestamp(epoch_us(event_at))::DATE AS event_date,
       s.module AS src_module, d.module AS dst_module,
       count(*) AS n_events, sum(exitw) AS exitw, count(DISTINCT (src, dst)) AS n_pairs
FROM usable JOIN graph_vertices s ON s.id = src JOIN graph_vertices d ON d.id = dst GROUP BY ALL

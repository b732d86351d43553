WITH
-- include usable_events
SELECT src, dst, arg_min(event_id, (event_at, event_id)) AS first_event_id,
       min(event_at) AS first_at,
       EXISTS (FROM graph_edges e WHERE e.src = u.dst AND e.dst = u.src) AS reverse_stored
FROM usable u ANTI JOIN graph_edges USING (src, dst) GROUP BY src, dst

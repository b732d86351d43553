usable AS (
    SELECT DISTINCT event_id, src, dst, coalesce(weight, 1) AS exitw, event_at
    FROM link_feed
    WHERE src IS NOT NULL AND dst IS NOT NULL
      AND (weight IS NULL OR (isfinite(weight) AND weight >= 0))
)

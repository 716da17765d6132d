-- uses: local_requests
WITH polls AS (
    SELECT *, epoch_us(as_of) - lag(epoch_us(as_of)) OVER watcher > 90000000 AS after_gap
    FROM local_requests
    WHERE viewer_id IS NOT NULL AND epoch_us(logged_at) - epoch_us(as_of) <= 3600000000
    WINDOW watcher AS (PARTITION BY viewer_id, source_category, stop_id ORDER BY as_of)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_gap) OVER (PARTITION BY viewer_id, source_category, stop_id ORDER BY as_of) AS session
    FROM polls
)
SELECT viewer_id, source_category, stop_id, min(as_of) AS started_at, max(as_of) AS ended_at, count(*) AS requests
FROM numbered
GROUP BY viewer_id, source_category, stop_id, session

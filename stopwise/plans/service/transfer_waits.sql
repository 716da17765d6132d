-- uses: day_departures
WITH times AS (
    SELECT DISTINCT source_category, stop_id, route_id, seconds FROM day_departures
), waits AS (
    SELECT
        source_category, stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id, a.seconds,
        min(b.seconds - a.seconds) FILTER (b.seconds - a.seconds BETWEEN 120 AND 3600) AS wait
    FROM times a JOIN times b USING (source_category, stop_id)
    WHERE a.route_id != b.route_id
    GROUP BY ALL
)
SELECT
    source_category, stop_id, from_route_id, to_route_id, count(*) AS arrivals, count(wait) AS connections,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL

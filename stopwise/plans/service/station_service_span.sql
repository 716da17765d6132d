-- uses: day_departures
SELECT
    source_category, stop_id, route_id, direction_id, min(seconds) AS first_seconds, max(seconds) AS last_seconds,
    printf('%02d:%02d', min(seconds) // 3600, min(seconds) % 3600 // 60) AS first_time,
    printf('%02d:%02d', max(seconds) // 3600, max(seconds) % 3600 // 60) AS last_time,
    count(DISTINCT seconds) AS departures
FROM day_departures
WHERE route_id IS NOT NULL
GROUP BY ALL

-- uses: day_departures
SELECT
    *,
    lead(seconds) OVER (PARTITION BY source_category, stop_id, route_id, direction_id ORDER BY seconds) - seconds AS gap
FROM (SELECT DISTINCT * EXCLUDE (trip_id) FROM day_departures WHERE route_id IS NOT NULL)
QUALIFY gap IS NOT NULL

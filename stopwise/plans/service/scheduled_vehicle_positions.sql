-- uses: headway_runs, running_trips, calls, station_positions
WITH visits AS (
    SELECT
        source_category, trip_id, run_origin_seconds, stop_id AS last_stop_id, lead(stop_id) OVER run AS next_stop_id,
        run_origin_seconds + offset_seconds AS reached, run_origin_seconds + lead(offset_seconds) OVER run AS due
    FROM (SELECT DISTINCT * FROM headway_runs SEMI JOIN running_trips USING (source_category, trip_id))
    JOIN calls USING (source_category, trip_id)
    WHERE offset_seconds IS NOT NULL
    WINDOW run AS (PARTITION BY source_category, trip_id, run_origin_seconds ORDER BY offset_seconds, stop_sequence)
)
SELECT
    v.* EXCLUDE (reached, due), (28800 - reached) / (due - reached) AS progress,
    a.lat + progress * (b.lat - a.lat) AS lat, a.lon + progress * (b.lon - a.lon) AS lon
FROM visits v
LEFT JOIN station_positions a ON a.source_category = v.source_category AND a.stop_id = last_stop_id
LEFT JOIN station_positions b ON b.source_category = v.source_category AND b.stop_id = next_stop_id
WHERE reached <= 28800 AND due > 28800

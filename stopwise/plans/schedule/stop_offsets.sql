-- uses: silver_stop_times
SELECT
    source_category, trip_id, stop_id, stop_sequence, route_id, direction_id,
    arrival_seconds - min(arrival_seconds) OVER (PARTITION BY source_category, trip_id) AS offset_seconds
FROM silver_stop_times
WHERE trip_id IS NOT NULL

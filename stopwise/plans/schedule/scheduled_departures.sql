-- uses: silver_trips, stop_offsets, headway_runs
SELECT
    trips.* EXCLUDE (headsign, shape_id), headsign, stop_id, stop_sequence,
    run_origin_seconds + offset_seconds AS predicted_seconds
FROM silver_trips trips
JOIN stop_offsets USING (source_category, trip_id)
JOIN headway_runs USING (source_category, trip_id)

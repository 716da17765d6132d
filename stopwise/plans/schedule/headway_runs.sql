-- uses: silver_frequencies
SELECT source_category, trip_id, unnest(range(start_seconds, end_seconds + 1, headway_secs)) AS run_origin_seconds
FROM silver_frequencies
WHERE headway_secs > 0

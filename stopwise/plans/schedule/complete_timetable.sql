-- uses: calls, silver_frequencies
WITH bases AS (
    SELECT source_category, trip_id, arg_min(departure_seconds, place) AS base
    FROM calls WHERE departure_seconds IS NOT NULL GROUP BY ALL
), runs(source_category, trip_id, run_start_seconds, kind) AS (
    SELECT source_category, trip_id, unnest(range(start_seconds, end_seconds, headway_secs)), 'headway'
    FROM silver_frequencies WHERE headway_secs > 0
    UNION
    SELECT source_category, trip_id, base, 'fixed'
    FROM bases ANTI JOIN silver_frequencies USING (source_category, trip_id)
)
SELECT
    source_category, trip_id, run_start_seconds, stop_sequence, stop_id, kind,
    run_start_seconds + calls.departure_seconds - base AS departure_seconds
FROM runs JOIN bases USING (source_category, trip_id) JOIN calls USING (source_category, trip_id)

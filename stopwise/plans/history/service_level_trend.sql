-- uses: typed_trips, typed_frequencies, batch_order
WITH batches AS (
    SELECT *, (
        SELECT max(t.batch_id) FROM batch_order t
        WHERE t.table_name = 'trips' AND t.source_category = f.source_category AND t.batch_id <= f.batch_id
    ) AS trips_batch_id
    FROM batch_order f WHERE table_name = 'frequencies'
), origins AS (
    SELECT source_category, batch_id, trip_id, unnest(range(start_seconds, end_seconds + 1, headway_secs)) AS origin
    FROM typed_frequencies WHERE is_sound AND headway_secs > 0
), trips AS (
    SELECT source_category, batch_id AS trips_batch_id, trip_id, route_id
    FROM typed_trips WHERE is_sound AND route_id IS NOT NULL
), counts AS (
    SELECT source_category, batch_id, route_id, count(DISTINCT (trip_id, origin)) AS total
    FROM batches NATURAL JOIN origins NATURAL JOIN trips GROUP BY ALL
)
SELECT
    source_category, batch_id, route_id, coalesce(total, 0) AS runs,
    lag(runs) OVER (PARTITION BY source_category, route_id ORDER BY batch_id) AS previous_runs,
    runs - previous_runs AS change
FROM batches NATURAL JOIN (SELECT DISTINCT source_category, route_id FROM counts) NATURAL LEFT JOIN counts
QUALIFY runs > 0 OR previous_runs > 0

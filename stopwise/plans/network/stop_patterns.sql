-- uses: calls, silver_trips
WITH patterns AS (
    SELECT
        source_category, route_id, direction_id, stop_ids,
        count(DISTINCT trip_id) AS trips, min(trip_id) AS first_trip_id
    FROM (SELECT source_category, trip_id, list(stop_id ORDER BY place) AS stop_ids FROM calls GROUP BY ALL)
    JOIN silver_trips USING (source_category, trip_id)
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_category, route_id, direction_id,
    (row_number() OVER by_use)::INT AS pattern_rank, stop_ids, trips, first_trip_id
FROM patterns
WINDOW by_use AS (PARTITION BY source_category, route_id, direction_id ORDER BY trips DESC, first_trip_id)

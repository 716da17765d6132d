-- uses: silver_stops, silver_stop_times, silver_trips, silver_routes, headway_runs, active_services
WITH timed AS (
    SELECT source_category, stop_id, trip_id FROM silver_stop_times WHERE arrival_seconds IS NOT NULL
), of_trips AS (
    FROM timed JOIN silver_trips USING (source_category, trip_id)
), with_runs AS (
    FROM of_trips SEMI JOIN headway_runs USING (source_category, trip_id)
), of_routes AS (
    FROM with_runs SEMI JOIN silver_routes USING (source_category, route_id)
), running AS (
    FROM of_routes JOIN active_services USING (source_category, service_id) WHERE service_date = DATE '2024-01-08'
), stations AS (
    SELECT source_category, stop_id, min(name) AS name FROM silver_stops WHERE stop_id IS NOT NULL GROUP BY ALL
), visits AS (
    SELECT source_category, stop_id, count(*) AS visit_count FROM silver_stop_times GROUP BY ALL
)
SELECT
    source_category, stop_id, name, coalesce(visit_count, 0) AS stop_times,
    CASE
        WHEN [source_category, stop_id] IN (SELECT [source_category, stop_id] FROM of_routes) THEN 'no_service'
        WHEN [source_category, stop_id] IN (SELECT [source_category, stop_id] FROM with_runs) THEN 'unknown_route'
        WHEN [source_category, stop_id] IN (SELECT [source_category, stop_id] FROM of_trips) THEN 'no_runs'
        WHEN [source_category, stop_id] IN (SELECT [source_category, stop_id] FROM timed) THEN 'unknown_trip'
        WHEN visit_count > 0 THEN 'no_arrival'
        ELSE 'no_stop_time'
    END AS reason
FROM stations
LEFT JOIN visits USING (source_category, stop_id)
ANTI JOIN running USING (source_category, stop_id)

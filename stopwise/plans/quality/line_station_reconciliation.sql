-- uses: silver_routes, silver_stops, silver_trips, silver_stop_times
WITH counts AS (
    SELECT
        source_category, route_id,
        (
            SELECT count(DISTINCT s.stop_id) FROM silver_routes r JOIN silver_stop_times s USING (source_category)
            WHERE s.route_id = r.short_name AND r.source_category = line.source_category AND r.route_id = line.route_id
        ) AS by_short_name,
        (
            SELECT count(DISTINCT s.stop_id) FROM silver_stop_times s
            WHERE s.source_category = line.source_category AND s.route_id = line.route_id
        ) AS by_route_id,
        (
            SELECT count(DISTINCT s.stop_id)
            FROM silver_trips t JOIN silver_stop_times s USING (source_category, trip_id)
            WHERE t.source_category = line.source_category AND t.route_id = line.route_id
        ) AS by_trips,
        (
            SELECT count(DISTINCT s.stop_id) FROM silver_stops s
            WHERE s.source_category = line.source_category AND s.primary_route_id = line.route_id
        ) AS by_stop_list
    FROM (SELECT DISTINCT source_category, route_id FROM silver_routes WHERE route_id IS NOT NULL) line
)
SELECT *, by_short_name = by_trips AND by_trips = by_stop_list AS agrees FROM counts

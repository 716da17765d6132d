-- uses: silver_agency, silver_routes, silver_stops, silver_trips
-- uses: silver_stop_times, silver_calendar, silver_frequencies, silver_shapes
WITH used(source_category, table_name, column_name, missing_value, target) AS (
    SELECT source_category, 'routes', 'agency_id', agency_id, 'agency' FROM silver_routes
    UNION ALL SELECT source_category, 'stops', 'route_id', primary_route_id, 'route' FROM silver_stops
    UNION ALL SELECT source_category, 'trips', 'route_id', route_id, 'route' FROM silver_trips
    UNION ALL SELECT source_category, 'trips', 'service_id', service_id, 'service' FROM silver_trips
    UNION ALL SELECT source_category, 'trips', 'shape_id', shape_id, 'shape' FROM silver_trips
    UNION ALL SELECT source_category, 'stop_times', 'trip_id', trip_id, 'trip' FROM silver_stop_times
    UNION ALL SELECT source_category, 'stop_times', 'stop_id', stop_id, 'stop' FROM silver_stop_times
    UNION ALL SELECT source_category, 'stop_times', 'route_id', route_id, 'short name' FROM silver_stop_times
    UNION ALL SELECT source_category, 'frequencies', 'trip_id', trip_id, 'trip' FROM silver_frequencies
), offered(source_category, missing_value, target) AS (
    SELECT source_category, agency_id, 'agency' FROM silver_agency
    UNION SELECT source_category, route_id, 'route' FROM silver_routes
    UNION SELECT source_category, short_name, 'short name' FROM silver_routes
    UNION SELECT source_category, service_id, 'service' FROM silver_calendar
    UNION SELECT source_category, shape_id, 'shape' FROM silver_shapes
    UNION SELECT source_category, trip_id, 'trip' FROM silver_trips
    UNION SELECT source_category, stop_id, 'stop' FROM silver_stops
)
SELECT source_category, table_name, column_name, missing_value, count(*) AS row_count
FROM used ANTI JOIN offered USING (source_category, missing_value, target)
WHERE missing_value IS NOT NULL
GROUP BY ALL

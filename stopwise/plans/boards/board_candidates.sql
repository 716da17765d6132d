-- uses: scheduled_departures, service_periods, silver_routes, silver_stops
SELECT
    source_category, stop_id, iso_weekday, start_date, end_date, predicted_seconds AS seconds,
    route_id, trip_id, stop_sequence, headsign, short_name AS line_short_name, long_name AS line_long_name, color
FROM scheduled_departures
JOIN service_periods USING (source_category, service_id)
JOIN silver_routes USING (source_category, route_id)
SEMI JOIN silver_stops USING (source_category, stop_id)

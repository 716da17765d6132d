-- uses: scheduled_departures, active_services
SELECT DISTINCT source_category, stop_id, route_id, direction_id, trip_id, predicted_seconds AS seconds
FROM scheduled_departures JOIN active_services USING (source_category, service_id)
WHERE service_date = DATE '2024-01-08' AND stop_id IS NOT NULL AND predicted_seconds IS NOT NULL

-- uses: scheduled_departures, active_services
SELECT
    source_category, service_date, trip_id, route_id, direction_id, headsign, stop_id, stop_sequence,
    to_timestamp(epoch(service_date) + predicted_seconds - 8 * 3600) AS departs_at
FROM scheduled_departures JOIN active_services USING (source_category, service_id)
WHERE predicted_seconds IS NOT NULL AND service_date BETWEEN DATE '2024-01-06' AND DATE '2024-01-08'

-- uses: headway_runs, silver_trips, silver_stop_times, active_services
SELECT DISTINCT source_category, route_id, service_date, trip_id, run_origin_seconds AS origin, duration
FROM headway_runs
JOIN silver_trips USING (source_category, trip_id)
JOIN active_services USING (source_category, service_id)
JOIN (
    SELECT source_category, trip_id, max(arrival_seconds) - min(arrival_seconds) AS duration
    FROM silver_stop_times GROUP BY ALL
) USING (source_category, trip_id)
WHERE route_id IS NOT NULL AND duration IS NOT NULL AND service_date <= DATE '2024-01-31'

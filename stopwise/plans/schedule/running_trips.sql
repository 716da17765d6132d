-- uses: silver_trips, active_services
SELECT silver_trips.*
FROM silver_trips JOIN active_services USING (source_category, service_id)
WHERE service_date = DATE '2024-01-08'

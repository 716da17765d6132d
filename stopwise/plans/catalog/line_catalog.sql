-- uses: silver_routes, silver_stop_times
SELECT
    *,
    (
        SELECT count(DISTINCT stop_id) FROM silver_stop_times visits
        WHERE visits.source_category = line.source_category AND visits.route_id = line.short_name
    ) AS num_stations,
    row_number() OVER (
        PARTITION BY source_category ORDER BY mode, short_name, route_id, long_name, color, text_color, status
    )::INT AS list_position
FROM (
    SELECT DISTINCT source_category, route_id, short_name, long_name, mode, color, text_color, status FROM silver_routes
) line

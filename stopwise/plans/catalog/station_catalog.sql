-- uses: silver_stops
SELECT
    *,
    row_number() OVER (
        PARTITION BY source_category ORDER BY name, stop_id, lat, lon, mode, wheelchair_accessible, status
    )::INT AS list_position
FROM (
    SELECT * EXCLUDE (primary_route_id), list_sort(list_distinct(list(primary_route_id))) AS route_ids
    FROM silver_stops GROUP BY ALL
)

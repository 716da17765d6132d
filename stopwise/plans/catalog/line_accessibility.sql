-- uses: silver_stops
SELECT
    source_category, primary_route_id AS route_id,
    count(*) AS stations,
    count(*) FILTER (accessible) AS accessible_stations,
    count(*) FILTER (NOT accessible) AS inaccessible_stations,
    count(*) FILTER (accessible IS NULL) AS unknown_stations,
    avg(accessible::INT) AS accessible_share
FROM (
    SELECT DISTINCT
        source_category, primary_route_id, stop_id,
        min(wheelchair_accessible) OVER (PARTITION BY source_category, stop_id) AS accessible
    FROM silver_stops
)
WHERE primary_route_id IS NOT NULL AND stop_id IS NOT NULL
GROUP BY ALL

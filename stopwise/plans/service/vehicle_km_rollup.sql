-- uses: headway_runs, running_trips, silver_routes, shape_geometries
WITH runs AS (
    SELECT source_category, coalesce(line_mode, 'unknown') AS mode, route_id, length_m
    FROM (SELECT DISTINCT * FROM headway_runs)
    NATURAL JOIN (SELECT source_category, trip_id, route_id, min(shape_id) AS shape_id FROM running_trips GROUP BY ALL)
    NATURAL LEFT JOIN shape_geometries
    NATURAL LEFT JOIN (SELECT source_category, route_id, min(mode) AS line_mode FROM silver_routes GROUP BY ALL)
    WHERE route_id IS NOT NULL
)
SELECT
    CASE grouping(source_category, mode, route_id)
        WHEN 0 THEN 'line' WHEN 1 THEN 'mode' WHEN 3 THEN 'feed' ELSE 'all'
    END
        AS level,
    source_category, mode, route_id, count(*) AS runs, count(*) - count(length_m) AS unmeasured_runs,
    coalesce(sum(length_m), 0) / 1000 AS vehicle_km
FROM runs
GROUP BY ROLLUP (source_category, mode, route_id)
HAVING count(*) > 0

-- uses: line_runs
WITH runs AS (
    FROM line_runs WHERE service_date = DATE '2024-01-08'
), levels AS (
    SELECT source_category, route_id, count(*) AS peak_vehicles, peak_seconds
    FROM runs NATURAL JOIN (SELECT DISTINCT source_category, route_id, origin AS peak_seconds FROM runs)
    WHERE origin <= peak_seconds AND peak_seconds < origin + duration
    GROUP BY ALL
)
FROM levels
QUALIFY row_number() OVER (PARTITION BY source_category, route_id ORDER BY peak_vehicles DESC, peak_seconds) = 1

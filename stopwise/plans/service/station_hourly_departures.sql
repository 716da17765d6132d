-- uses: day_departures
SELECT
    *, row_number() OVER (PARTITION BY source_category, stop_id ORDER BY departures DESC, service_hour) = 1 AS is_peak
FROM (
    SELECT
        source_category, stop_id, (seconds // 3600)::INT AS service_hour,
        count(DISTINCT (trip_id, seconds)) AS departures, count(DISTINCT route_id) AS line_count
    FROM day_departures GROUP BY ALL
)

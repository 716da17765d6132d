-- uses: silver_trips, silver_stop_times, station_positions, shape_points
WITH served AS (
    SELECT DISTINCT source_category, shape_id, stop_id
    FROM silver_trips JOIN silver_stop_times USING (source_category, trip_id)
), distances AS (
    SELECT
        source_category, shape_id, stop_id, pt_sequence,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS metres,
        min(metres) OVER (PARTITION BY source_category, shape_id, stop_id) AS distance_m
    FROM served
    JOIN station_positions a USING (source_category, stop_id)
    JOIN shape_points b USING (source_category, shape_id)
)
SELECT source_category, shape_id, stop_id, min(pt_sequence) AS pt_sequence, distance_m, distance_m > 100 AS off_shape
FROM distances
WHERE metres <= distance_m + 0.001
GROUP BY ALL

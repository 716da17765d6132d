-- uses: silver_stops, station_positions
WITH stations AS (
    SELECT source_category, stop_id, bool_and(wheelchair_accessible) AS accessible
    FROM silver_stops WHERE stop_id IS NOT NULL GROUP BY ALL
), placed AS (
    FROM stations JOIN station_positions USING (source_category, stop_id)
), pairs AS (
    SELECT
        source_category, a.stop_id, b.stop_id AS other_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS metres
    FROM placed a JOIN placed b USING (source_category)
    WHERE NOT a.accessible AND b.accessible
    QUALIFY metres <= min(metres) OVER (PARTITION BY source_category, a.stop_id) + 0.001
)
SELECT source_category, stop_id, min(other_id) AS accessible_stop_id, min(metres) AS distance_m
FROM stations LEFT JOIN pairs USING (source_category, stop_id)
WHERE NOT accessible
GROUP BY ALL

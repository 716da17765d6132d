-- uses: station_positions
SELECT
    a.source_category AS category_a, a.stop_id AS stop_id_a, b.source_category AS category_b, b.stop_id AS stop_id_b,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) AS distance_m,
    category_a = category_b AS same_feed
FROM station_positions a JOIN station_positions b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
WHERE (category_a, stop_id_a) < (category_b, stop_id_b) AND distance_m <= 300

-- uses: shape_points
SELECT
    source_category, shape_id, list(a ORDER BY pt_sequence) AS points, count(*) AS point_count,
    sum(2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    )))) AS length_m,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM (
    SELECT *, struct_pack(lat, lon) AS a, coalesce(lead(a) OVER shape, a) AS b
    FROM shape_points
    WINDOW shape AS (PARTITION BY source_category, shape_id ORDER BY pt_sequence)
)
GROUP BY ALL

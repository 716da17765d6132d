-- uses: hops, station_positions
WITH links AS (
    SELECT
        source_category, from_stop_id, to_stop_id, count(DISTINCT trip_id) AS trips,
        min(hop_seconds) FILTER (hop_seconds >= 0) AS min_seconds,
        median(hop_seconds) FILTER (hop_seconds >= 0) AS median_seconds,
        max(hop_seconds) FILTER (hop_seconds >= 0) AS max_seconds
    FROM hops GROUP BY ALL
)
SELECT
    links.*,
    CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) END AS distance_m
FROM links
LEFT JOIN station_positions a ON a.source_category = links.source_category AND a.stop_id = from_stop_id
LEFT JOIN station_positions b ON b.source_category = links.source_category AND b.stop_id = to_stop_id

-- uses: complete_timetable, running_trips, station_positions
WITH visits AS (
    SELECT DISTINCT source_category, stop_id, trip_id, run_start_seconds
    FROM complete_timetable SEMI JOIN running_trips USING (source_category, trip_id)
), strips AS (
    SELECT *, unnest(range(-3, 4)) + floor(lat / 0.002)::INT AS lat_index,
        if(abs(lat) > 89.98, 90000, ceil(4 / cos(radians(lat))))::INT AS width
    FROM station_positions SEMI JOIN visits USING (source_category, stop_id)
), cells AS (
    SELECT *, (unnest(range(-width, width)) + floor(lon / 0.002)::INT + 270000) % 180000 - 90000 AS lon_index
    FROM strips WHERE lat_index BETWEEN -45000 AND 44999
), near AS (
    SELECT *, 2 * 6371000 * asin(sqrt(least(1,
        sin(radians((lat_index + 0.5) * 0.002 - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians((lat_index + 0.5) * 0.002))
            * sin(radians((lon_index + 0.5) * 0.002 - lon) / 2) ** 2
    ))) AS distance_m
    FROM cells WHERE distance_m <= 400
)
SELECT
    lat_index::INT AS lat_index, lon_index::INT AS lon_index,
    count(DISTINCT (source_category, stop_id)) AS stations, count(DISTINCT source_category) AS feeds,
    count(DISTINCT (source_category, trip_id, run_start_seconds)) AS runs, min(distance_m) AS nearest_m
FROM near JOIN visits USING (source_category, stop_id)
GROUP BY ALL

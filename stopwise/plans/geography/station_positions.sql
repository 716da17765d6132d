-- uses: silver_stops
SELECT source_category, stop_id, lat, lon
FROM silver_stops
WHERE stop_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
QUALIFY row_number() OVER (PARTITION BY source_category, stop_id ORDER BY lat, lon) = 1

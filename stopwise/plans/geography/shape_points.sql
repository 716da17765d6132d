-- uses: silver_shapes
FROM silver_shapes
WHERE shape_id IS NOT NULL AND pt_sequence IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
QUALIFY row_number() OVER (PARTITION BY source_category, shape_id, pt_sequence ORDER BY lat, lon) = 1

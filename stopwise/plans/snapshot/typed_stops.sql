-- Every loaded stops row, typed where it is sound.
SELECT
    _category AS source_category,
    stop_id,
    stop_name AS name,
    try_cast(stop_lat AS DOUBLE) AS lat,
    try_cast(stop_lon AS DOUBLE) AS lon,
    category AS mode,
    route_id AS primary_route_id,
    lower(trim(isoku, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS wheelchair_accessible,
    status,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (stop_lat IS NULL OR regexp_full_match(stop_lat, ' *[0-9.eE+-]+ *')
            AND coalesce(isfinite(try_cast(stop_lat AS DOUBLE)), false))
        AND (stop_lon IS NULL OR regexp_full_match(stop_lon, ' *[0-9.eE+-]+ *')
            AND coalesce(isfinite(try_cast(stop_lon AS DOUBLE)), false))
        AND (isoku IS NULL OR regexp_full_match(lower(isoku), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AS is_sound
FROM gtfs_stops

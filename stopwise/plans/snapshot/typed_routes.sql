-- Every loaded routes row, typed where it is sound.
SELECT
    _category AS source_category,
    route_id,
    agency_id,
    route_short_name AS short_name,
    route_long_name AS long_name,
    route_desc AS description,
    try_cast(route_type AS INT) AS route_type,
    route_color AS color,
    route_text_color AS text_color,
    category AS mode,
    status,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (route_type IS NULL OR regexp_full_match(route_type, ' *[+-]?[0-9]{1,9} *'))
        AS is_sound
FROM gtfs_routes

-- Every loaded trips row, typed where it is sound.
SELECT
    _category AS source_category,
    trip_id,
    route_id,
    service_id,
    trip_headsign AS headsign,
    try_cast(direction_id AS INT) AS direction_id,
    shape_id,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (direction_id IS NULL OR regexp_full_match(direction_id, ' *[+-]?[0-9]{1,9} *'))
        AS is_sound
FROM gtfs_trips

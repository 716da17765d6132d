-- Every loaded stop_times row, typed where it is sound.
SELECT
    _category AS source_category,
    trip_id,
    route_id,
    try_cast(direction_id AS INT) AS direction_id,
    stop_id,
    try_cast(stop_sequence AS INT) AS stop_sequence,
    arrival_time,
    departure_time,
    try(list_reduce(string_split(arrival_time, ':')::INT[], lambda sum, part: sum * 60 + part)) AS arrival_seconds,
    try(list_reduce(string_split(departure_time, ':')::INT[], lambda sum, part: sum * 60 + part)) AS departure_seconds,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (direction_id IS NULL OR regexp_full_match(direction_id, ' *[+-]?[0-9]{1,9} *'))
        AND (stop_sequence IS NULL OR regexp_full_match(stop_sequence, ' *[+-]?[0-9]{1,9} *'))
        AND (arrival_time IS NULL OR regexp_full_match(arrival_time, ' *[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2} *'))
        AND (departure_time IS NULL OR regexp_full_match(departure_time, ' *[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2} *'))
        AS is_sound
FROM gtfs_stop_times

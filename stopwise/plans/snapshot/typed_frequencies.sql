-- Every loaded frequencies row, typed where it is sound.
SELECT
    _category AS source_category,
    trip_id,
    start_time,
    end_time,
    try_cast(headway_secs AS INT) AS headway_secs,
    try(list_reduce(string_split(start_time, ':')::INT[], lambda sum, part: sum * 60 + part)) AS start_seconds,
    try(list_reduce(string_split(end_time, ':')::INT[], lambda sum, part: sum * 60 + part)) AS end_seconds,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (headway_secs IS NULL OR regexp_full_match(headway_secs, ' *[+-]?[0-9]{1,9} *'))
        AND (start_time IS NULL OR regexp_full_match(start_time, ' *[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2} *'))
        AND (end_time IS NULL OR regexp_full_match(end_time, ' *[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2} *'))
        AS is_sound
FROM gtfs_frequencies

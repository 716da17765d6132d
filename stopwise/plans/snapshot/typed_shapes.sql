-- Every loaded shapes row, typed where it is sound.
SELECT
    _category AS source_category,
    shape_id,
    try_cast(shape_pt_sequence AS INT) AS pt_sequence,
    try_cast(shape_pt_lat AS DOUBLE) AS lat,
    try_cast(shape_pt_lon AS DOUBLE) AS lon,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (shape_pt_sequence IS NULL OR regexp_full_match(shape_pt_sequence, ' *[+-]?[0-9]{1,9} *'))
        AND (shape_pt_lat IS NULL OR regexp_full_match(shape_pt_lat, ' *[0-9.eE+-]+ *')
            AND coalesce(isfinite(try_cast(shape_pt_lat AS DOUBLE)), false))
        AND (shape_pt_lon IS NULL OR regexp_full_match(shape_pt_lon, ' *[0-9.eE+-]+ *')
            AND coalesce(isfinite(try_cast(shape_pt_lon AS DOUBLE)), false))
        AS is_sound
FROM gtfs_shapes

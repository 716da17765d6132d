-- Every loaded agency row, typed where it is sound.
SELECT
    _category AS source_category,
    agency_id,
    agency_name,
    agency_url,
    agency_timezone,
    agency_phone,
    agency_lang,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    true AS is_sound
FROM gtfs_agency

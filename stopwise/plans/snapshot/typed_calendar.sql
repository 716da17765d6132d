-- Every loaded calendar row, typed where it is sound.
SELECT
    _category AS source_category,
    service_id,
    lower(trim(monday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS monday,
    lower(trim(tuesday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS tuesday,
    lower(trim(wednesday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS wednesday,
    lower(trim(thursday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS thursday,
    lower(trim(friday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS friday,
    lower(trim(saturday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS saturday,
    lower(trim(sunday, ' ')) IN ('1', 'true', 't', 'yes', 'y') AS sunday,
    try_strptime(start_date, '%Y%m%d')::DATE AS start_date,
    try_strptime(end_date, '%Y%m%d')::DATE AS end_date,
    _batch_id AS batch_id,
    _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS in_latest,
    (monday IS NULL OR regexp_full_match(lower(monday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (tuesday IS NULL OR regexp_full_match(lower(tuesday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (wednesday IS NULL OR regexp_full_match(lower(wednesday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (thursday IS NULL OR regexp_full_match(lower(thursday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (friday IS NULL OR regexp_full_match(lower(friday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (saturday IS NULL OR regexp_full_match(lower(saturday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (sunday IS NULL OR regexp_full_match(lower(sunday), ' *(1|true|t|yes|y|0|false|f|no|n) *'))
        AND (start_date IS NULL OR regexp_full_match(start_date, ' *[0-9]{8} *')
            AND coalesce(year(try_strptime(start_date, '%Y%m%d')) > 0, false))
        AND (end_date IS NULL OR regexp_full_match(end_date, ' *[0-9]{8} *')
            AND coalesce(year(try_strptime(end_date, '%Y%m%d')) > 0, false))
        AS is_sound
FROM gtfs_calendar

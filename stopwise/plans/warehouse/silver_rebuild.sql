-- uses: typed_agency, typed_routes, typed_stops, typed_trips
-- uses: typed_stop_times, typed_calendar, typed_frequencies, typed_shapes
WITH loaded(table_name, source_category, batch_id, is_sound) AS (
    SELECT 'agency', source_category, batch_id, is_sound FROM typed_agency WHERE in_latest
    UNION ALL SELECT 'routes', source_category, batch_id, is_sound FROM typed_routes WHERE in_latest
    UNION ALL SELECT 'stops', source_category, batch_id, is_sound FROM typed_stops WHERE in_latest
    UNION ALL SELECT 'trips', source_category, batch_id, is_sound FROM typed_trips WHERE in_latest
    UNION ALL SELECT 'stop_times', source_category, batch_id, is_sound FROM typed_stop_times WHERE in_latest
    UNION ALL SELECT 'calendar', source_category, batch_id, is_sound FROM typed_calendar WHERE in_latest
    UNION ALL SELECT 'frequencies', source_category, batch_id, is_sound FROM typed_frequencies WHERE in_latest
    UNION ALL SELECT 'shapes', source_category, batch_id, is_sound FROM typed_shapes WHERE in_latest
), expected AS (
    SELECT
        source_category,
        unnest(['agency', 'routes', 'stops', 'trips', 'stop_times', 'calendar', 'frequencies', 'shapes'])
        AS table_name
    FROM (SELECT DISTINCT source_category FROM loaded)
), figures AS (
    SELECT
        source_category, table_name, batch_id,
        count(batch_id) AS source_rows, count(*) FILTER (NOT is_sound) AS malformed_rows
    FROM expected NATURAL LEFT JOIN loaded
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN bool_or(batch_id IS NULL) OVER feed THEN 'missing_table'
        WHEN bool_or(malformed_rows > 0) OVER feed THEN 'malformed'
        ELSE 'published'
    END AS status,
    if(status = 'published', source_rows, 0) AS written_rows
FROM figures
WINDOW feed AS (PARTITION BY source_category)

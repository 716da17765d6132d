WITH cells(table_name, source_category, batch_id, column_name, v, expected_type) AS (
    SELECT 'routes', _category, _batch_id, 'route_type', route_type, 'int' FROM gtfs_routes
    UNION ALL SELECT 'stops', _category, _batch_id, 'stop_lat', stop_lat, 'number' FROM gtfs_stops
    UNION ALL SELECT 'stops', _category, _batch_id, 'stop_lon', stop_lon, 'number' FROM gtfs_stops
    UNION ALL SELECT 'stops', _category, _batch_id, 'isoku', isoku, 'flag' FROM gtfs_stops
    UNION ALL SELECT 'trips', _category, _batch_id, 'direction_id', direction_id, 'int' FROM gtfs_trips
    UNION ALL SELECT 'stop_times', _category, _batch_id, 'direction_id', direction_id, 'int' FROM gtfs_stop_times
    UNION ALL SELECT 'stop_times', _category, _batch_id, 'stop_sequence', stop_sequence, 'int' FROM gtfs_stop_times
    UNION ALL SELECT 'stop_times', _category, _batch_id, 'arrival_time', arrival_time, 'clock' FROM gtfs_stop_times
    UNION ALL SELECT 'stop_times', _category, _batch_id, 'departure_time', departure_time, 'clock' FROM gtfs_stop_times
    UNION ALL SELECT 'calendar', _category, _batch_id, 'monday', monday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'tuesday', tuesday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'wednesday', wednesday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'thursday', thursday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'friday', friday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'saturday', saturday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'sunday', sunday, 'flag' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'start_date', start_date, 'date' FROM gtfs_calendar
    UNION ALL SELECT 'calendar', _category, _batch_id, 'end_date', end_date, 'date' FROM gtfs_calendar
    UNION ALL SELECT 'frequencies', _category, _batch_id, 'headway_secs', headway_secs, 'int' FROM gtfs_frequencies
    UNION ALL SELECT 'frequencies', _category, _batch_id, 'start_time', start_time, 'clock' FROM gtfs_frequencies
    UNION ALL SELECT 'frequencies', _category, _batch_id, 'end_time', end_time, 'clock' FROM gtfs_frequencies
    UNION ALL SELECT 'shapes', _category, _batch_id, 'shape_pt_sequence', shape_pt_sequence, 'int' FROM gtfs_shapes
    UNION ALL SELECT 'shapes', _category, _batch_id, 'shape_pt_lat', shape_pt_lat, 'number' FROM gtfs_shapes
    UNION ALL SELECT 'shapes', _category, _batch_id, 'shape_pt_lon', shape_pt_lon, 'number' FROM gtfs_shapes
), counted AS (
    SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
)
SELECT * RENAME (v AS raw_value), batch_id = max(batch_id) OVER (PARTITION BY table_name, source_category) AS in_latest
FROM counted
QUALIFY v IS NOT NULL AND NOT CASE expected_type
    WHEN 'int' THEN regexp_full_match(v, ' *[+-]?[0-9]{1,9} *')
    WHEN 'number' THEN regexp_full_match(v, ' *[0-9.eE+-]+ *') AND coalesce(isfinite(try_cast(v AS DOUBLE)), false)
    WHEN 'flag' THEN lower(trim(v, ' ')) IN ('1', 'true', 't', 'yes', 'y', '0', 'false', 'f', 'no', 'n')
    WHEN 'date' THEN regexp_full_match(v, ' *[0-9]{8} *') AND coalesce(year(try_strptime(v, '%Y%m%d')) > 0, false)
    WHEN 'clock' THEN regexp_full_match(v, ' *[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2} *')
END

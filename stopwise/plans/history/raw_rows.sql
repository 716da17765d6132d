-- Every loaded row of the eight tables, with its natural key and its fields as a list.
SELECT * FROM (
    SELECT 'agency', _category, _batch_id, _loaded_at, agency_id, '',
        [agency_id, agency_name, agency_url, agency_timezone, agency_phone, agency_lang]
    FROM gtfs_agency
    UNION ALL
    SELECT 'routes', _category, _batch_id, _loaded_at, route_id, '',
        [route_id, agency_id, route_short_name, route_long_name, route_desc, route_type, route_color,
        route_text_color, category, status]
    FROM gtfs_routes
    UNION ALL
    SELECT 'stops', _category, _batch_id, _loaded_at, stop_id, route_id,
        [stop_id, stop_name, stop_lat, stop_lon, category, route_id, geometry, isoku, status, search]
    FROM gtfs_stops
    UNION ALL
    SELECT 'trips', _category, _batch_id, _loaded_at, trip_id, '',
        [route_id, service_id, trip_id, trip_headsign, direction_id, shape_id]
    FROM gtfs_trips
    UNION ALL
    SELECT 'stop_times', _category, _batch_id, _loaded_at, trip_id, stop_sequence,
        [route_id, direction_id, trip_id, arrival_time, departure_time, stop_id, stop_sequence]
    FROM gtfs_stop_times
    UNION ALL
    SELECT 'calendar', _category, _batch_id, _loaded_at, service_id, '',
        [service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday, start_date, end_date]
    FROM gtfs_calendar
    UNION ALL
    SELECT 'frequencies', _category, _batch_id, _loaded_at, trip_id, start_time,
        [trip_id, start_time, end_time, headway_secs]
    FROM gtfs_frequencies
    UNION ALL
    SELECT 'shapes', _category, _batch_id, _loaded_at, shape_id, shape_pt_sequence,
        [shape_id, shape_pt_lon, shape_pt_lat, shape_pt_sequence]
    FROM gtfs_shapes
) AS loaded(table_name, source_category, batch_id, loaded_at, key_1, key_2, fields)

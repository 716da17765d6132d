-- uses: malformed_values
WITH loaded AS (
    SELECT 'agency' AS table_name, _category, _batch_id, [agency_id] AS key, []::VARCHAR[] AS typed,
        [agency_id, agency_name, agency_url, agency_timezone, agency_phone, agency_lang] AS fields
    FROM gtfs_agency
    UNION ALL
    SELECT 'routes', _category, _batch_id, [route_id], ['int ' || route_type],
        [route_id, agency_id, route_short_name, route_long_name, route_desc, route_type, route_color,
        route_text_color, category, status]
    FROM gtfs_routes
    UNION ALL
    SELECT 'stops', _category, _batch_id, [stop_id, concat('line ', route_id)],
        ['number ' || stop_lat, 'number ' || stop_lon, 'flag ' || isoku],
        [stop_id, stop_name, stop_lat, stop_lon, category, route_id, geometry, isoku, status, search]
    FROM gtfs_stops
    UNION ALL
    SELECT 'trips', _category, _batch_id, [trip_id], ['int ' || direction_id],
        [route_id, service_id, trip_id, trip_headsign, direction_id, shape_id]
    FROM gtfs_trips
    UNION ALL
    SELECT 'stop_times', _category, _batch_id, [trip_id, try_cast(stop_sequence AS INT)::VARCHAR],
        ['int ' || direction_id, 'clock ' || arrival_time, 'clock ' || departure_time, 'int ' || stop_sequence],
        [route_id, direction_id, trip_id, arrival_time, departure_time, stop_id, stop_sequence]
    FROM gtfs_stop_times
    UNION ALL
    SELECT 'calendar', _category, _batch_id, [service_id],
        ['date ' || start_date, 'date ' || end_date]
            || ['flag ' || day FOR day IN [monday, tuesday, wednesday, thursday, friday, saturday, sunday]],
        [service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday, start_date, end_date]
    FROM gtfs_calendar
    UNION ALL
    SELECT 'frequencies', _category, _batch_id,
        [trip_id, try(list_reduce(string_split(start_time, ':')::INT[], lambda sum, part: sum * 60 + part))::VARCHAR],
        ['clock ' || start_time, 'clock ' || end_time, 'int ' || headway_secs],
        [trip_id, start_time, end_time, headway_secs]
    FROM gtfs_frequencies
    UNION ALL
    SELECT 'shapes', _category, _batch_id, [shape_id, try_cast(shape_pt_sequence AS INT)::VARCHAR],
        ['number ' || shape_pt_lon, 'number ' || shape_pt_lat, 'int ' || shape_pt_sequence],
        [shape_id, shape_pt_lon, shape_pt_lat, shape_pt_sequence]
    FROM gtfs_shapes
), latest AS (
    SELECT * RENAME (_category AS source_category) FROM loaded
    QUALIFY _batch_id = max(_batch_id) OVER (PARTITION BY table_name, _category)
), sound AS (
    SELECT source_category, table_name, key, [nullif(field, '') FOR field IN fields] AS fields FROM latest
    WHERE NOT list_has_any(typed, (SELECT coalesce(list(expected_type || ' ' || raw_value), []) FROM malformed_values))
        AND len([part FOR part IN key IF part != '']) = len(key)
), firsts AS MATERIALIZED (
    SELECT source_category, table_name, min(fields) AS fields FROM sound GROUP BY source_category, table_name, key
), ids AS (
    SELECT [source_category, table_name, fields[1]] FROM firsts
), trips AS (
    FROM firsts WHERE table_name = 'trips'
        AND [source_category, 'routes', fields[1]] IN (FROM ids) AND [source_category, 'calendar', fields[2]] IN (FROM ids)
), trip_ids AS (
    SELECT [source_category, fields[3]] FROM trips
)
FROM firsts WHERE CASE table_name
    WHEN 'trips' THEN [source_category, fields[3]] IN (FROM trip_ids)
    WHEN 'stop_times' THEN [source_category, fields[3]] IN (FROM trip_ids)
        AND [source_category, 'stops', fields[6]] IN (FROM ids)
    WHEN 'frequencies' THEN [source_category, fields[1]] IN (FROM trip_ids)
    ELSE true
END

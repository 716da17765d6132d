-- uses: local_requests, raw_rows
-- uses: typed_routes, typed_stops, typed_trips, typed_stop_times, typed_frequencies, typed_calendar
WITH known AS (
    SELECT table_name, source_category, batch_id, min(loaded_at) AS known_at FROM raw_rows GROUP BY ALL
), asked AS (
    SELECT
        request_id, source_category, stop_id, row_limit, local_date, now,
        max(batch_id) FILTER (table_name = 'routes') AS routes_batch_id,
        max(batch_id) FILTER (table_name = 'stops') AS stops_batch_id,
        max(batch_id) FILTER (table_name = 'trips') AS trips_batch_id,
        max(batch_id) FILTER (table_name = 'stop_times') AS stop_times_batch_id,
        max(batch_id) FILTER (table_name = 'frequencies') AS frequencies_batch_id,
        max(batch_id) FILTER (table_name = 'calendar') AS calendar_batch_id
    FROM local_requests JOIN known USING (source_category)
    WHERE known_at <= as_of
    GROUP BY ALL
), visits AS (
    SELECT
        source_category, batch_id AS stop_times_batch_id, trip_id, stop_id, stop_sequence,
        arrival_seconds - min(arrival_seconds) OVER (PARTITION BY source_category, batch_id, trip_id) AS offset_seconds
    FROM typed_stop_times WHERE is_sound
), runs AS (
    SELECT
        source_category, batch_id AS frequencies_batch_id, trip_id,
        unnest(range(start_seconds, end_seconds + 1, headway_secs)) AS origin
    FROM typed_frequencies WHERE is_sound AND headway_secs > 0
), stations AS (
    SELECT DISTINCT source_category, batch_id AS stops_batch_id, stop_id FROM typed_stops WHERE is_sound
), trips AS (
    SELECT source_category, batch_id AS trips_batch_id, trip_id, route_id, service_id, headsign
    FROM typed_trips WHERE is_sound
), routes AS (
    SELECT
        source_category, batch_id AS routes_batch_id, route_id,
        short_name AS line_short_name, long_name AS line_long_name, color
    FROM typed_routes WHERE is_sound
), periods AS (
    SELECT * RENAME (batch_id AS calendar_batch_id) FROM typed_calendar WHERE is_sound
), calling AS MATERIALIZED (
    FROM asked NATURAL JOIN stations NATURAL JOIN visits
), described AS MATERIALIZED (
    FROM calling NATURAL JOIN trips
), running AS MATERIALIZED (
    FROM described NATURAL JOIN routes NATURAL JOIN periods
    WHERE local_date BETWEEN start_date AND end_date
        AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(local_date)]
), candidates AS (
    SELECT *, origin + offset_seconds AS seconds FROM running NATURAL JOIN runs
)
SELECT
    request_id, stop_times_batch_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY seconds, route_id, trip_id, stop_sequence, headsign, line_short_name, line_long_name, color
    )::INT AS position,
    route_id, line_short_name, line_long_name, color, headsign,
    printf('%02d:%02d', seconds // 3600, seconds % 3600 // 60) AS scheduled_time,
    round_even((seconds - now) / 60, 0)::BIGINT AS minutes_away
FROM candidates
WHERE seconds >= now
QUALIFY position <= coalesce(row_limit, 8)

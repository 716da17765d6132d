-- uses: local_requests, board_candidates
WITH asked AS (
    SELECT * REPLACE (now + back * 86400 AS now), local_date - back::INT AS service_date
    FROM local_requests, range(2) AS days(back)
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY seconds - now, service_date,
            route_id, trip_id, stop_sequence, headsign, line_short_name, line_long_name, color
    )::INT AS position,
    route_id, line_short_name, line_long_name, color, headsign,
    printf('%02d:%02d', seconds // 3600 % 24, seconds % 3600 // 60) AS scheduled_time,
    round_even((seconds - now) / 60, 0)::BIGINT AS minutes_away,
    service_date
FROM asked JOIN board_candidates USING (source_category, stop_id)
WHERE iso_weekday = isodow(service_date) AND service_date BETWEEN start_date AND end_date AND seconds >= now
QUALIFY position <= coalesce(row_limit, 8)

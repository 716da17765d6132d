-- uses: local_requests, board_candidates, silver_agency
WITH zones AS (
    SELECT source_category, min(agency_timezone) AS named_zone
    FROM silver_agency
    WHERE agency_timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
    GROUP BY ALL
), asked AS (
    SELECT * REPLACE (wall::DATE AS local_date, epoch_us(wall) // 1000000 % 86400 AS now)
    FROM (
        SELECT *, timezone(coalesce(named_zone, 'Etc/GMT-8'), as_of) AS wall
        FROM local_requests LEFT JOIN zones USING (source_category)
    )
)
SELECT
    request_id, coalesce(named_zone, '+08:00') AS time_zone,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY seconds, route_id, trip_id, stop_sequence, headsign, line_short_name, line_long_name, color
    )::INT AS position,
    route_id, line_short_name, line_long_name, color, headsign,
    printf('%02d:%02d', seconds // 3600, seconds % 3600 // 60) AS scheduled_time,
    round_even((seconds - now) / 60, 0)::BIGINT AS minutes_away
FROM asked JOIN board_candidates USING (source_category, stop_id)
WHERE iso_weekday = isodow(local_date) AND local_date BETWEEN start_date AND end_date AND seconds >= now
QUALIFY position <= coalesce(row_limit, 8)

-- uses: board_candidates
SELECT
    source_category, stop_id,
    row_number() OVER (
        PARTITION BY source_category, stop_id
        ORDER BY seconds, route_id, trip_id, stop_sequence, headsign, line_short_name, line_long_name, color
    )::INT AS position,
    route_id, line_short_name, line_long_name, color, headsign,
    printf('%02d:%02d', seconds // 3600, seconds % 3600 // 60) AS scheduled_time,
    round_even((seconds - now) / 60, 0)::BIGINT AS minutes_away
FROM board_candidates, (SELECT DATE '2024-01-08' AS local_date, 28800 AS now)
WHERE iso_weekday = isodow(local_date) AND local_date BETWEEN start_date AND end_date AND seconds >= now
QUALIFY position <= 8

-- uses: request_candidates
SELECT
    request_id, position, route_id, line_short_name, line_long_name, color, headsign,
    printf('%02d:%02d', seconds // 3600, seconds % 3600 // 60) AS scheduled_time,
    round_even((seconds - now) / 60, 0)::BIGINT AS minutes_away
FROM request_candidates
WHERE position <= coalesce(row_limit, 8)

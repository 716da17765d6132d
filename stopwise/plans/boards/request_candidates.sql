-- uses: local_requests, board_candidates
SELECT
    request_id, row_limit, now, seconds, route_id, line_short_name, line_long_name, color, headsign,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY seconds, route_id, trip_id, stop_sequence, headsign, line_short_name, line_long_name, color
    )::INT AS position
FROM local_requests JOIN board_candidates USING (source_category, stop_id)
WHERE iso_weekday = isodow(local_date) AND local_date BETWEEN start_date AND end_date AND seconds >= now

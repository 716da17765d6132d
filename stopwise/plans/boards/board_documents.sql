-- uses: local_requests, departure_boards, silver_stops
SELECT
    request_id, source_category, stop_id, name, 'scheduled' AS source,
    'These times come from the published schedule and are not live.' AS note,
    printf('%02d:%02d:%02d', now // 3600, now % 3600 // 60, now % 60) AS server_time,
    coalesce(board, []) AS departures
FROM local_requests
JOIN (SELECT source_category, stop_id, min(name) AS name FROM silver_stops GROUP BY ALL)
    USING (source_category, stop_id)
LEFT JOIN (
    SELECT request_id, list(
        struct_pack(route_id, line_short_name, line_long_name, color, headsign, scheduled_time, minutes_away)
        ORDER BY position
    ) AS board
    FROM departure_boards GROUP BY ALL
) USING (request_id)
WHERE coalesce(row_limit, 8) >= 0

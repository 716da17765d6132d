SELECT
    category AS source_category, stop_id, to_timestamp(epoch_us(as_of) // 900000000 * 900) AS window_start,
    count(DISTINCT request_id) AS requests, count(DISTINCT viewer_id) AS viewers
FROM board_requests
WHERE epoch_us(logged_at) - epoch_us(as_of) <= 3600000000
GROUP BY ALL

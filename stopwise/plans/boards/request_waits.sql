-- uses: local_requests, request_candidates, silver_stops
SELECT
    source_category, stop_id,
    count(*) AS requests,
    count(*) FILTER (wait IS NULL) AS empty_boards,
    count(*) FILTER (wait <= 600) AS within_ten_minutes,
    avg(wait) AS mean_wait_seconds,
    max(wait) AS max_wait_seconds
FROM local_requests
LEFT JOIN (SELECT request_id, seconds - now AS wait FROM request_candidates WHERE position = 1) USING (request_id)
SEMI JOIN silver_stops USING (source_category, stop_id)
GROUP BY ALL

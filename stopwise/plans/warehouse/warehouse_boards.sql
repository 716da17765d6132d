-- uses: local_requests, board_documents, silver_rebuild, silver_stops
WITH stations AS (
    SELECT DISTINCT source_category, stop_id, true AS is_served
    FROM silver_stops SEMI JOIN (FROM silver_rebuild WHERE status = 'published') USING (source_category)
), judged AS (
    SELECT DISTINCT request_id, source_category, stop_id,
        CASE WHEN is_served IS NULL THEN 'unknown_station' WHEN row_limit < 0 THEN 'bad_limit' ELSE 'ok' END AS status
    FROM local_requests LEFT JOIN stations USING (source_category, stop_id)
)
SELECT judged.*, name, source, note, server_time, departures
FROM judged LEFT JOIN (SELECT *, 'ok' AS status FROM board_documents) USING (request_id, status)

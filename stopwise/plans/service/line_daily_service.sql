-- uses: line_runs
SELECT
    source_category, route_id, service_date, count(*) AS runs, sum(duration)::BIGINT AS vehicle_seconds,
    min(origin) AS first_start_seconds, max(origin + duration) AS last_end_seconds
FROM line_runs
GROUP BY ALL

-- uses: hops, running_trips, headway_runs
WITH by_line AS (
    SELECT source_category, from_stop_id, to_stop_id, route_id, count(*) AS line_runs
    FROM hops
    JOIN (SELECT source_category, trip_id, min(route_id) AS route_id FROM running_trips GROUP BY ALL)
        USING (source_category, trip_id)
    JOIN (SELECT DISTINCT * FROM headway_runs) USING (source_category, trip_id)
    WHERE from_stop_id != to_stop_id AND route_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_category, from_stop_id, to_stop_id,
    sum(line_runs)::BIGINT AS runs,
    count(*) AS line_count,
    first(route_id ORDER BY line_runs DESC, route_id) AS main_route_id,
    max(line_runs) / sum(line_runs) AS main_share
FROM by_line
GROUP BY ALL

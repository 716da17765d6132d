-- uses: departure_gaps
SELECT
    source_category, stop_id, route_id, direction_id, count(*) AS gaps,
    min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds, median(gap) AS median_gap_seconds,
    sum(gap * gap) / (2 * sum(gap)) AS expected_wait_seconds
FROM departure_gaps
GROUP BY ALL

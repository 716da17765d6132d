-- uses: calls
SELECT
    source_category, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(DISTINCT trip_id) AS trips,
    min(b.arrival_seconds - a.departure_seconds) AS min_seconds,
    max(b.arrival_seconds - a.departure_seconds) AS max_seconds,
    min(b.place - a.place)::INT AS min_hops
FROM calls a JOIN calls b USING (source_category, trip_id)
WHERE a.place < b.place AND a.stop_id != b.stop_id AND b.arrival_seconds >= a.departure_seconds
GROUP BY ALL

-- uses: calls
SELECT
    source_category, trip_id, a.stop_sequence, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
    b.arrival_seconds - a.departure_seconds AS hop_seconds
FROM calls a JOIN calls b USING (source_category, trip_id)
WHERE b.place = a.place + 1

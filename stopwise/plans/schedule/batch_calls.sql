-- uses: typed_stop_times
-- The calls of every trip in every batch.
SELECT *, row_number() OVER (PARTITION BY source_category, batch_id, trip_id ORDER BY stop_sequence) AS place
FROM (
    SELECT * FROM (
        SELECT *, arrival_seconds - min(arrival_seconds) OVER trip AS offset_seconds
        FROM typed_stop_times
        WHERE is_sound
        WINDOW trip AS (PARTITION BY source_category, batch_id, trip_id)
    )
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_category, batch_id, trip_id, stop_sequence
        ORDER BY arrival_seconds, departure_seconds, stop_id
    )
)

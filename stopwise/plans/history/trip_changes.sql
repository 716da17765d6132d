-- uses: batch_calls, batch_order
WITH pairs AS (
    SELECT source_category, previous_batch_id AS old_batch_id, batch_id AS new_batch_id
    FROM batch_order WHERE table_name = 'stop_times' AND next_batch_id IS NULL AND previous_batch_id IS NOT NULL
), lists AS (
    SELECT
        source_category, trip_id, batch_id, old_batch_id, new_batch_id, list(stop_id ORDER BY place) AS stops,
        list(arrival_seconds ORDER BY place) AS arrivals, list(departure_seconds ORDER BY place) AS departures
    FROM batch_calls JOIN pairs USING (source_category) GROUP BY ALL
)
SELECT
    source_category, trip_id, old_batch_id, new_batch_id,
    CASE
        WHEN a.stops IS NULL THEN 'added' WHEN b.stops IS NULL THEN 'removed' WHEN a.stops != b.stops THEN 'rerouted'
        WHEN a.arrivals IS DISTINCT FROM b.arrivals OR a.departures IS DISTINCT FROM b.departures THEN 'retimed'
    END AS change,
    coalesce(len(a.stops), 0) AS old_calls,
    coalesce(len(b.stops), 0) AS new_calls,
    if(change = 'retimed', list_max([abs(p[1] - p[2]) FOR p IN list_zip(a.arrivals, b.arrivals)]), NULL)
        AS max_shift_seconds
FROM (FROM lists WHERE batch_id = old_batch_id) a
FULL JOIN (FROM lists WHERE batch_id = new_batch_id) b USING (source_category, trip_id, old_batch_id, new_batch_id)
WHERE change IS NOT NULL

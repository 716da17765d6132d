-- uses: raw_rows, batch_order
WITH sightings AS (
    SELECT source_category, fields, batch_id, batch_number, count(*) AS copies
    FROM raw_rows NATURAL JOIN batch_order WHERE table_name = 'stop_times' GROUP BY ALL
), numbered AS (
    SELECT
        *, batch_number - row_number() OVER (PARTITION BY source_category, fields, copies ORDER BY batch_id) AS missed
    FROM sightings
)
SELECT
    source_category, fields[1] AS route_id, fields[2] AS direction_id, fields[3] AS trip_id,
    fields[4] AS arrival_time, fields[5] AS departure_time, fields[6] AS stop_id, fields[7] AS stop_sequence,
    copies, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM numbered
GROUP BY source_category, fields, copies, missed

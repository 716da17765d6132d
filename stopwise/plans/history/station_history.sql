-- uses: typed_stops, batch_order
WITH sightings AS (
    SELECT DISTINCT
        struct_pack(source_category, stop_id, name, lat, lon, mode, wheelchair_accessible, status) AS version,
        batch_id, batch_number, next_batch_id
    FROM typed_stops JOIN batch_order USING (source_category, batch_id)
    WHERE table_name = 'stops' AND is_sound AND stop_id IS NOT NULL
), series AS (
    SELECT version, min(batch_id) AS valid_from, arg_max_null(next_batch_id, batch_number) AS valid_to
    FROM (SELECT *, batch_number - row_number() OVER (PARTITION BY version ORDER BY batch_id) AS missed FROM sightings)
    GROUP BY version, missed
)
SELECT version.*, valid_from, valid_to, valid_to IS NULL AS is_current FROM series

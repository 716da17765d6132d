-- uses: hops, network_hops
SELECT
    hops.*, distance_m,
    CASE
        WHEN hop_seconds < 0 THEN 'backwards'
        WHEN hop_seconds = 0 AND from_stop_id != to_stop_id THEN 'instant'
        WHEN hop_seconds > 0 AND distance_m / 1000 > 200 * hop_seconds / 3600 THEN 'too_fast'
    END AS fault
FROM hops JOIN network_hops USING (source_category, from_stop_id, to_stop_id)
WHERE fault IS NOT NULL

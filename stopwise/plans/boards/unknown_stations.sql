-- uses: local_requests, silver_stops
SELECT
    request_id, source_category, stop_id, as_of,
    CASE
        WHEN source_category NOT IN (SELECT _category FROM gtfs_stops) THEN 'unknown_feed'
        WHEN EXISTS (FROM gtfs_stops s WHERE s._category = r.source_category AND s.stop_id = r.stop_id)
            THEN 'not_current'
        ELSE 'never_listed'
    END AS reason
FROM local_requests r ANTI JOIN silver_stops USING (source_category, stop_id)

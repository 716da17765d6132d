-- uses: station_catalog
SELECT * EXCLUDE (list_position)
FROM station_catalog
NATURAL JOIN (SELECT _category AS source_category, max(_batch_id) AS batch_id FROM gtfs_stops GROUP BY ALL)

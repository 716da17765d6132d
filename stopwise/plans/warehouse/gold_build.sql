-- uses: silver_rebuild, line_catalog, station_catalog, scheduled_departures
SELECT
    source_category,
    (SELECT count(*) FROM line_catalog t WHERE t.source_category = feed.source_category) AS line_count,
    (SELECT count(*) FROM station_catalog t WHERE t.source_category = feed.source_category) AS station_count,
    (SELECT count(*) FROM scheduled_departures t WHERE t.source_category = feed.source_category) AS departure_count
FROM (SELECT DISTINCT source_category FROM silver_rebuild WHERE status = 'published') feed

-- uses: station_catalog
SELECT
    source_category, route_id,
    row_number() OVER (PARTITION BY source_category, route_id ORDER BY members.list_position)::INT AS list_position,
    stop_id, name, lat, lon, mode, wheelchair_accessible, status, route_ids
FROM (SELECT *, unnest(route_ids) AS route_id FROM station_catalog) members
WHERE route_id != ''

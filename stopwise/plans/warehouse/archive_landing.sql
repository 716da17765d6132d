SELECT
    split_part(path, '/', 2) AS source_category,
    left(split_part(path, '/', 3), 16) AS batch_id,
    length(hex(content)) // 2 AS size_bytes,
    sha256(content) AS sha256,
    lead(path) OVER in_order IS NULL AS is_newest,
    lag(content) OVER in_order IS NOT DISTINCT FROM content AS same_as_previous
FROM feed_archives
WHERE regexp_full_match(path, 'gtfs_static/[^/]+/[0-9]{8}T[0-9]{6}Z\.zip')
WINDOW in_order AS (PARTITION BY split_part(path, '/', 2) ORDER BY path)

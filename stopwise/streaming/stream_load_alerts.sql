SELECT
    *,
    lag(row_count) OVER (PARTITION BY source_category ORDER BY batch_id) AS previous_rows,
    CASE
        WHEN previous_rows IS NULL THEN 'first' WHEN row_count < 0.7 * previous_rows THEN 'shrunk'
        WHEN row_count > 1.3 * previous_rows THEN 'swollen' ELSE 'steady'
    END AS status
FROM (
    SELECT _category AS source_category, _batch_id AS batch_id, count(*) AS row_count
    FROM gtfs_stop_times GROUP BY ALL
)

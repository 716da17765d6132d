-- uses: raw_rows
SELECT
    *,
    row_number() OVER in_order AS batch_number,
    lag(batch_id) OVER in_order AS previous_batch_id,
    lag(row_count) OVER in_order AS previous_rows,
    lead(batch_id) OVER in_order AS next_batch_id
FROM (SELECT table_name, source_category, batch_id, count(*) AS row_count FROM raw_rows GROUP BY ALL)
WINDOW in_order AS (PARTITION BY table_name, source_category ORDER BY batch_id)

-- uses: raw_rows, batch_order
WITH kept AS (
    SELECT table_name, source_category, batch_id, fields FROM raw_rows
    INTERSECT ALL
    SELECT table_name, source_category, next_batch_id, fields FROM raw_rows NATURAL JOIN batch_order
)
SELECT
    table_name, source_category, batch_id, previous_batch_id,
    row_count - count(fields) AS added_rows,
    coalesce(previous_rows, 0) - count(fields) AS removed_rows,
    count(fields) AS kept_rows,
    added_rows + removed_rows = 0 AS unchanged
FROM batch_order NATURAL LEFT JOIN kept
GROUP BY table_name, source_category, batch_id, previous_batch_id, row_count, previous_rows

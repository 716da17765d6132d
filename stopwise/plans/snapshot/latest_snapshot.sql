-- uses: raw_rows
SELECT
    source_category, table_name, newest AS batch_id,
    count(*) FILTER (r.batch_id = newest) AS row_count,
    count(*) FILTER (r.batch_id < newest) AS superseded_rows,
    count(DISTINCT r.batch_id) AS batch_count,
    newest < max(newest) OVER (PARTITION BY source_category) AS is_fallback
FROM (SELECT *, max(batch_id) OVER (PARTITION BY source_category, table_name) AS newest FROM raw_rows) r
GROUP BY source_category, table_name, newest

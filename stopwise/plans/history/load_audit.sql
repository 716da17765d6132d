-- uses: raw_rows
WITH batches AS (
    SELECT
        table_name, source_category, batch_id, count(*) AS row_count, count(DISTINCT fields) AS distinct_rows,
        count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_load
    FROM raw_rows GROUP BY ALL
)
SELECT
    * EXCLUDE (first_load),
    strftime(timezone('UTC', first_load), '%Y%m%dT%H%M%SZ') AS first_load_id,
    EXISTS (
        FROM batches b
        WHERE b.table_name = a.table_name AND b.source_category = a.source_category
            AND b.batch_id > a.batch_id AND b.first_load < a.first_load
    ) AS loaded_late
FROM batches a

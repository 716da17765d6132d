-- uses: raw_rows
SELECT source_category, table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT fields) AS variants
FROM (FROM raw_rows QUALIFY batch_id = max(batch_id) OVER (PARTITION BY source_category, table_name))
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

-- Each distinct request with its date and second of the day at UTC+8.
SELECT DISTINCT
    * RENAME (category AS source_category),
    DATE '1970-01-01' + ((epoch_us(as_of) // 1000000 + 28800) // 86400)::INT AS local_date,
    (epoch_us(as_of) // 1000000 + 28800) % 86400 AS now
FROM board_requests

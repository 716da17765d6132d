-- uses: service_periods
SELECT source_category, service_id, service_date, (iso_weekday - 1)::INT AS weekday, count(*) AS calendar_rows
FROM service_periods
JOIN (SELECT DATE '2024-01-01' + range::INT AS service_date FROM range(366))
    ON isodow(service_date) = iso_weekday AND service_date BETWEEN start_date AND end_date
WHERE service_id IS NOT NULL
GROUP BY ALL

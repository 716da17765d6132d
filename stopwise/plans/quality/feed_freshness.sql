-- uses: service_periods
WITH ends AS (
    SELECT source_category, max(last_day) FILTER (last_day >= start_date) AS last_service_date
    FROM (SELECT *, end_date - ((isodow(end_date) - iso_weekday + 7) % 7)::INT AS last_day FROM service_periods)
    GROUP BY ALL
), loads AS (
    SELECT _category AS source_category, _batch_id AS batch_id, timezone('Etc/GMT-8', _loaded_at)::DATE AS loaded_on
    FROM gtfs_calendar
    QUALIFY row_number() OVER (PARTITION BY _category ORDER BY _batch_id DESC, _loaded_at DESC) = 1
)
SELECT
    source_category, batch_id, (DATE '2024-01-29' - loaded_on)::INT AS age_days, last_service_date,
    (last_service_date - DATE '2024-01-29')::INT AS days_left,
    CASE
        WHEN days_left IS NULL THEN 'no_service' WHEN days_left < 0 THEN 'expired'
        WHEN days_left <= 14 THEN 'expiring' ELSE 'ok'
    END AS status
FROM loads LEFT JOIN ends USING (source_category)

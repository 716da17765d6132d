-- uses: local_requests, scheduled_departures, service_periods, silver_stops
WITH days AS (
    SELECT source_category, stop_id, local_date, count(DISTINCT viewer_id) AS viewers
    FROM local_requests SEMI JOIN silver_stops USING (source_category, stop_id)
    GROUP BY ALL
), supply AS (
    SELECT source_category, stop_id, local_date, count(DISTINCT (trip_id, predicted_seconds)) AS runs
    FROM days
    JOIN scheduled_departures USING (source_category, stop_id)
    JOIN service_periods USING (source_category, service_id)
    WHERE iso_weekday = isodow(local_date) AND local_date BETWEEN start_date AND end_date
        AND predicted_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, coalesce(runs, 0) AS departures, viewers / runs AS viewers_per_departure
FROM days LEFT JOIN supply USING (source_category, stop_id, local_date)

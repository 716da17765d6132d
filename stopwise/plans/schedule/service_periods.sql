-- uses: silver_calendar
-- Each calendar row once for every weekday that it flags, Monday being 1.
SELECT source_category, service_id, start_date, end_date, iso_weekday
FROM silver_calendar, range(1, 8) AS days(iso_weekday)
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][iso_weekday]

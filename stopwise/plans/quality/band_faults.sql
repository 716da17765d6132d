-- uses: silver_frequencies
WITH listed AS (
    SELECT source_category, trip_id, start_seconds, end_seconds, headway_secs
    FROM silver_frequencies WHERE trip_id IS NOT NULL
), sound AS (
    SELECT DISTINCT * FROM listed WHERE headway_secs > 0 AND start_seconds <= end_seconds
)
SELECT *, 'incomplete' AS fault FROM listed WHERE start_seconds IS NULL OR end_seconds IS NULL OR headway_secs IS NULL
UNION SELECT *, 'bad_headway' FROM listed WHERE headway_secs <= 0
UNION SELECT *, 'reversed' FROM listed WHERE end_seconds < start_seconds
UNION SELECT *, 'repeated' FROM listed GROUP BY ALL HAVING count(*) > 1
UNION SELECT a.*, 'overlap' FROM sound a JOIN sound b USING (source_category, trip_id)
    WHERE a != b AND a.start_seconds < b.end_seconds AND b.start_seconds < a.end_seconds
UNION SELECT a.*, 'double_run' FROM sound a JOIN sound b USING (source_category, trip_id)
    WHERE a != b AND b.start_seconds = a.end_seconds AND (a.end_seconds - a.start_seconds) % a.headway_secs = 0

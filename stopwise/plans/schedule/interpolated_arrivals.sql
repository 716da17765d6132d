-- uses: calls
WITH framed AS (
    SELECT
        *,
        max(if(arrival_seconds IS NULL, NULL, place)) OVER forwards AS i,
        arg_max(arrival_seconds, place) OVER forwards AS a,
        min(if(arrival_seconds IS NULL, NULL, place)) OVER backwards AS j,
        arg_min(arrival_seconds, place) OVER backwards AS b
    FROM calls
    WINDOW forwards AS (PARTITION BY source_category, trip_id ORDER BY place),
        backwards AS (PARTITION BY source_category, trip_id ORDER BY place DESC)
)
SELECT
    source_category, trip_id, stop_sequence, stop_id,
    if(i = j, a, floor(a + (b - a) * (place - i) / (j - i)))::INT AS arrival_seconds,
    CASE WHEN i = j THEN 'given' WHEN i < j THEN 'interpolated' ELSE 'unknown' END AS basis
FROM framed

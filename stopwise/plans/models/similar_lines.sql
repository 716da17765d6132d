-- uses: silver_stops
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY source_category, route_id) AS size
    FROM (
        SELECT DISTINCT source_category, primary_route_id AS route_id, lower(trim(name, ' ')) AS plain_name
        FROM silver_stops WHERE primary_route_id IS NOT NULL AND name IS NOT NULL
    )
    QUALIFY size >= 3
)
SELECT
    a.source_category AS category_a, a.route_id AS route_id_a,
    b.source_category AS category_b, b.route_id AS route_id_b,
    count(*) AS shared_names, count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM names a JOIN names b USING (plain_name)
WHERE (a.source_category, a.route_id) < (b.source_category, b.route_id)
GROUP BY ALL
HAVING similarity >= 0.6

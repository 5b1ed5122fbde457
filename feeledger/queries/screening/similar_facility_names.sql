-- Pairs of active names that share at least three quarters of their character pairs.
-- uses: active_facilities
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, substr(bare, unnest(range(1, length(bare))), 2) AS pair
        FROM (SELECT fm_name AS name, translate(fm_name, ' 　', '') AS bare FROM active_facilities)
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.pair = b.pair AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.75

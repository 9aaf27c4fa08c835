-- Tries all choices of one contact for each pair of a trio.
WITH contacts AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, seen_at AS moment FROM links WHERE src <> dst
)
SELECT x.a, x.b, y.b AS c, CAST(min(greatest(x.moment, y.moment, z.moment)) AS TIMESTAMP) AS first_at
FROM contacts x JOIN contacts y ON y.a = x.b JOIN contacts z ON z.a = x.a AND z.b = y.b
WHERE greatest(x.moment, y.moment, z.moment) - least(x.moment, y.moment, z.moment) <= INTERVAL 168 HOURS
GROUP BY ALL

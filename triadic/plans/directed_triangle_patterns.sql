-- Counts each triangle's mutual pairs and the arrows that leave each account.
WITH arrows AS (
    SELECT DISTINCT src, dst FROM links WHERE src <> dst
), pairs AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) = 2 AS mutual,
        CAST(bool_or(src < dst) AS INT) AS up, CAST(bool_or(src > dst) AS INT) AS down
    FROM arrows GROUP BY ALL
), corners AS (
    SELECT CAST(x.mutual AS INT) + CAST(y.mutual AS INT) + CAST(z.mutual AS INT) AS n_mutual,
        x.up + z.up AS from_a, x.down + y.up AS from_b, y.down + z.down AS from_c, x.mutual AS ab, y.mutual AS bc
    FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b
), named AS (
    SELECT CASE n_mutual WHEN 3 THEN '300' WHEN 2 THEN '210'
        WHEN 0 THEN CASE WHEN from_a = 1 AND from_b = 1 AND from_c = 1 THEN '030C' ELSE '030T' END
        ELSE CASE CASE WHEN ab THEN from_c WHEN bc THEN from_a ELSE from_b END WHEN 2 THEN '120D' WHEN 0 THEN '120U' ELSE '120C' END
        END AS pattern
    FROM corners
)
SELECT p.pattern, count(n.pattern) AS n_triangles
FROM (SELECT unnest(['030T', '030C', '120D', '120U', '120C', '210', '300']) AS pattern) p LEFT JOIN named n ON n.pattern = p.pattern
GROUP BY p.pattern

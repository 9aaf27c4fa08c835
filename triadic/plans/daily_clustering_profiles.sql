-- The whole graph counted anew for each day, from all edges first seen by then.
WITH edges AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, CAST(min(seen_at) AS DATE) AS day
    FROM links WHERE src <> dst GROUP BY ALL
), corners AS (
    SELECT unnest([x.src, x.dst, y.dst]) AS id, greatest(x.day, y.day, z.day) AS day
    FROM edges x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = x.src AND z.dst = y.dst
), days AS (
    SELECT DISTINCT day FROM edges
), degrees AS (
    SELECT d.day, id, count(*) AS degree
    FROM days d JOIN (SELECT unnest([src, dst]) AS id, day FROM edges) e ON e.day <= d.day GROUP BY ALL
), triangles AS (
    SELECT d.day, id, count(*) AS triangles FROM days d JOIN corners c ON c.day <= d.day GROUP BY ALL
), vertices AS (
    SELECT day, coalesce(triangles, 0) AS triangles, degree * (degree - 1) // 2 AS wedges,
        CASE WHEN degree < 1000 THEN degree ELSE CAST(floor(ln(1 + (degree - 1000) / ln(2))) AS BIGINT) + 1000 END AS bin
    FROM degrees LEFT JOIN triangles USING (day, id)
), alike AS (
    -- Vertices with as many wedges share a denominator, so their coefficients add up exactly.
    SELECT day, bin, wedges, count(*) AS n, sum(triangles) AS triangles FROM vertices GROUP BY ALL
)
SELECT day, bin, CAST(sum(n) AS BIGINT) AS n_vertices, sum(triangles / nullif(wedges, 0)) / sum(n) FILTER (wedges > 0) AS coeff,
    CAST(sum(triangles) AS BIGINT) AS triangle_corners, sum(triangles) / nullif(sum(wedges * n), 0) AS weighted_coeff
FROM alike GROUP BY day, bin

-- Exact per-bin clustering of every graph, each with its own degree bins.
WITH g AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src <> dst
),
deg AS (
    SELECT graph_id, id, count(*) AS degree
    FROM (SELECT graph_id, src AS id FROM g UNION ALL SELECT graph_id, dst AS id FROM g) AS ends
    GROUP BY graph_id, id
),
tri AS (
    SELECT e1.graph_id, e1.src AS a, e1.dst AS b, e2.dst AS c
    FROM g AS e1
    JOIN g AS e2 ON e1.graph_id = e2.graph_id AND e1.src = e2.src AND e1.dst < e2.dst
    JOIN g AS e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.dst AND e3.dst = e2.dst
),
corners AS (
    SELECT graph_id, id, count(*) AS triangles
    FROM (SELECT graph_id, a AS id FROM tri UNION ALL SELECT graph_id, b FROM tri UNION ALL SELECT graph_id, c FROM tri) AS t
    GROUP BY graph_id, id
),
local AS (
    SELECT deg.graph_id, deg.id, deg.degree, coalesce(corners.triangles, 0) AS triangles,
           CASE WHEN deg.degree >= 2 THEN coalesce(corners.triangles, 0) / (deg.degree * (deg.degree - 1) / 2) END AS coeff
    FROM deg LEFT JOIN corners ON deg.graph_id = corners.graph_id AND deg.id = corners.id
)
SELECT graph_id,
       CASE WHEN degree < 1000 THEN degree ELSE CAST(floor(ln(1 + (degree - 1000) / ln(2))) AS BIGINT) + 1000 END AS bin,
       count(*) AS n_vertices, avg(coeff) AS coeff, CAST(sum(triangles) AS BIGINT) AS triangle_corners,
       CASE WHEN sum(degree * (degree - 1) // 2) > 0 THEN sum(triangles) / sum(degree * (degree - 1) // 2) END AS weighted_coeff
FROM local GROUP BY 1, 2

-- Mean local coefficient over vertices of degree at least 2.
WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
deg AS (
    SELECT id, count(*) AS degree
    FROM (SELECT src AS id FROM g UNION ALL SELECT dst AS id FROM g) AS ends
    GROUP BY id
),
tri AS (
    SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
    FROM g AS e1
    JOIN g AS e2 ON e1.src = e2.src AND e1.dst < e2.dst
    JOIN g AS e3 ON e3.src = e1.dst AND e3.dst = e2.dst
),
corners AS (
    SELECT id, count(*) AS triangles
    FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) AS t
    GROUP BY id
),
local AS (
    SELECT deg.id, deg.degree, coalesce(corners.triangles, 0) AS triangles,
           CASE WHEN deg.degree >= 2 THEN coalesce(corners.triangles, 0) / (deg.degree * (deg.degree - 1) / 2) END AS coeff
    FROM deg LEFT JOIN corners ON deg.id = corners.id
)
SELECT count(coeff) AS n_counted, avg(coeff) AS coeff FROM local

-- Degree bin of each vertex (tau = 1000, omega = 2).
WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
deg AS (
    SELECT id, count(*) AS degree
    FROM (SELECT src AS id FROM g UNION ALL SELECT dst AS id FROM g) AS ends
    GROUP BY id
)
SELECT id, degree, CASE WHEN degree < 1000 THEN degree ELSE CAST(floor(ln(1 + (degree - 1000) / ln(2))) AS BIGINT) + 1000 END AS bin FROM deg

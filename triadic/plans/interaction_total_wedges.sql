-- Total wedges of the simple interaction graph (0 when empty).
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
SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) AS n_wedges FROM deg

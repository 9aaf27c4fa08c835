-- Vertices of the simple interaction graph.
WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT src AS id FROM g UNION SELECT dst FROM g

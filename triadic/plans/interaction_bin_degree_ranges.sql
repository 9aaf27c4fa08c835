-- Observed degree range, vertices, wedges and wedge share per degree bin.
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
b AS (
    SELECT CASE WHEN degree < 1000 THEN degree ELSE CAST(floor(ln(1 + (degree - 1000) / ln(2))) AS BIGINT) + 1000 END AS bin, min(degree) AS min_degree, max(degree) AS max_degree, count(*) AS n_vertices,
           CAST(sum(degree * (degree - 1) // 2) AS BIGINT) AS n_wedges
    FROM deg GROUP BY 1
)
SELECT bin, min_degree, max_degree, n_vertices, n_wedges,
       CASE WHEN sum(n_wedges) OVER () > 0 THEN n_wedges / sum(n_wedges) OVER () END AS wedge_share
FROM b

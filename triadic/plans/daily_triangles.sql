-- New edges, triangles closed (on the latest day of their three edges) and running total per UTC day.
WITH e AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(min(seen_at)) / 86400000000) AS INTEGER) AS DATE) AS day
    FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    GROUP BY 1, 2
),
tri AS (
    SELECT greatest(e1.day, e2.day, e3.day) AS day
    FROM e AS e1
    JOIN e AS e2 ON e1.src = e2.src AND e1.dst < e2.dst
    JOIN e AS e3 ON e3.src = e1.dst AND e3.dst = e2.dst
),
nt AS (SELECT day, count(*) AS n FROM tri GROUP BY day),
ne AS (SELECT day, count(*) AS new_edges FROM e GROUP BY day),
d AS (SELECT ne.day, ne.new_edges, coalesce(nt.n, 0) AS new_triangles FROM ne LEFT JOIN nt ON ne.day = nt.day)
SELECT day, new_edges, new_triangles, CAST(sum(new_triangles) OVER (ORDER BY day) AS BIGINT) AS total_triangles
FROM d

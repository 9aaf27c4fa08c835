-- New and cumulative edges and vertices of the simple graph per UTC day of first sighting.
WITH e AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(min(seen_at)) / 86400000000) AS INTEGER) AS DATE) AS day
    FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    GROUP BY 1, 2
),
v AS (SELECT id, min(day) AS day FROM (SELECT src AS id, day FROM e UNION ALL SELECT dst, day FROM e) AS u GROUP BY id),
ne AS (SELECT day, count(*) AS n FROM e GROUP BY day),
nv AS (SELECT day, count(*) AS n FROM v GROUP BY day),
d AS (
    SELECT coalesce(ne.day, nv.day) AS day, coalesce(ne.n, 0) AS new_edges, coalesce(nv.n, 0) AS new_vertices
    FROM ne FULL JOIN nv ON ne.day = nv.day
)
SELECT day, new_edges, CAST(sum(new_edges) OVER (ORDER BY day) AS BIGINT) AS total_edges,
       new_vertices, CAST(sum(new_vertices) OVER (ORDER BY day) AS BIGINT) AS total_vertices
FROM d

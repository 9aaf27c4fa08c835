-- One-row profile of how dirty the raw interaction log is.
WITH d AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
p AS (SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM d)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS n_null_end,
       count(*) FILTER (WHERE src = dst) AS n_self_loops,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, seen_at, loaded_at FROM links) AS u) AS n_redelivered,
       (SELECT count(*) FROM d) AS n_directed,
       (SELECT count(*) FROM d JOIN d AS r ON d.src = r.dst AND d.dst = r.src WHERE d.src < d.dst) AS n_reciprocal,
       (SELECT count(*) FROM p) AS n_simple_edges,
       (SELECT count(*) FROM (SELECT lo FROM p UNION SELECT hi FROM p) AS v) AS n_vertices,
       count(*) FILTER (WHERE CAST(DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS DATE) - CAST(DATE '1970-01-01' + CAST(floor(epoch_us(seen_at) / 86400000000) AS INTEGER) AS DATE) >= 2) AS n_late
FROM links

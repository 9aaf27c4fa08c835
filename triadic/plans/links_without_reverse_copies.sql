-- The raw log minus every copy of the larger-first direction of each reciprocal pair.
WITH d AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
dropped AS (SELECT d.src, d.dst FROM d JOIN d AS r ON d.src = r.dst AND d.dst = r.src WHERE d.src > d.dst)
SELECT l.src, l.dst FROM links AS l
WHERE NOT EXISTS (SELECT 1 FROM dropped WHERE dropped.src = l.src AND dropped.dst = l.dst)

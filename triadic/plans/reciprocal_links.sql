-- Distinct directed pairs of the log whose reverse also occurs (self-loops included).
WITH d AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT d.src, d.dst FROM d JOIN d AS r ON d.src = r.dst AND d.dst = r.src

-- Simple undirected graph of the interaction log: non-null, distinct ends, each unordered pair once.
WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT src, dst FROM g

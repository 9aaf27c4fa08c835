-- Counts, for each row of the log, the first contacts before its moment.
WITH firsts AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(seen_at) AS moment FROM links WHERE src <> dst GROUP BY ALL
), gained AS (
    SELECT a AS id, moment FROM firsts UNION ALL SELECT b, moment FROM firsts
), asked AS (
    SELECT src AS id, seen_at FROM links UNION SELECT dst, seen_at FROM links
), known AS (
    SELECT q.id, q.seen_at, count(g.id) AS degree FROM asked q LEFT JOIN gained g ON g.id = q.id AND g.moment < q.seen_at GROUP BY ALL
)
SELECT l.src, l.dst, CAST(l.seen_at AS TIMESTAMP) AS seen_at, CAST(l.loaded_at AS TIMESTAMP) AS loaded_at,
    s.degree AS src_degree, d.degree AS dst_degree
FROM links l LEFT JOIN known s ON s.id = l.src AND s.seen_at = l.seen_at LEFT JOIN known d ON d.id = l.dst AND d.seen_at = l.seen_at

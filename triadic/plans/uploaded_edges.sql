-- Good lines of every accepted uploaded file, as written (direction, repeats and self-loops kept).
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM edge_lines),
parsed AS (
    SELECT file_id, line_no, t = '' AS blank,
           CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS dst
    FROM (
        SELECT file_id, line_no, t,
               regexp_replace(string_split(t, ',')[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS f1,
               CASE WHEN len(string_split(t, ',')) >= 2
                    THEN regexp_replace(string_split(t, ',')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') END AS f2
        FROM (SELECT file_id, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM lines) AS x
    ) AS y
),
graded AS (SELECT *, NOT blank AND src IS NOT NULL AND dst IS NOT NULL AS good FROM parsed),
outcomes AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE good) AS n_good,
           min(line_no) FILTER (WHERE NOT blank AND NOT good) AS first_bad_line
    FROM graded GROUP BY file_id
)
SELECT g.file_id, g.line_no, g.src, g.dst
FROM graded AS g JOIN outcomes AS o ON g.file_id = o.file_id
WHERE g.good AND o.first_bad_line IS NULL

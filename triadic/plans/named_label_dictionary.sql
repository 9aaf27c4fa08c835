-- Each distinct trimmed label with its id and the rows it appears in (a self-loop row counts once).
WITH t AS (
    SELECT row_number() OVER () AS row_id,
           regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
           regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
    FROM named_links
),
labels AS (
    SELECT DISTINCT row_id, label FROM (SELECT row_id, a AS label FROM t UNION ALL SELECT row_id, b FROM t) AS u
    WHERE label IS NOT NULL
)
SELECT (CAST(md5_number_upper(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS HUGEINT)
        - CASE WHEN md5_number_upper(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 9223372036854775808
               THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END)::BIGINT AS id, label, count(*) AS n_rows
FROM labels GROUP BY label

-- Size, wedges, triangles and transitivity of the graph of hashed labels.
WITH ids AS (
    SELECT (CAST(md5_number_upper(regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS HUGEINT)
        - CASE WHEN md5_number_upper(regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 9223372036854775808
               THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END)::BIGINT AS s, (CAST(md5_number_upper(regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS HUGEINT)
        - CASE WHEN md5_number_upper(regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 9223372036854775808
               THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END)::BIGINT AS d
    FROM named_links
    WHERE src_name IS NOT NULL AND dst_name IS NOT NULL
      AND regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
      AND regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
g AS (SELECT DISTINCT least(s, d) AS src, greatest(s, d) AS dst FROM ids WHERE s <> d),
deg AS (
    SELECT id, count(*) AS degree FROM (SELECT src AS id FROM g UNION ALL SELECT dst FROM g) AS ends GROUP BY id
),
tri AS (
    SELECT count(*) AS triangles
    FROM g AS e1
    JOIN g AS e2 ON e1.src = e2.src AND e1.dst < e2.dst
    JOIN g AS e3 ON e3.src = e1.dst AND e3.dst = e2.dst
)
SELECT (SELECT count(*) FROM deg) AS n_vertices, (SELECT count(*) FROM g) AS n_edges,
       (SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) FROM deg) AS n_wedges,
       tri.triangles,
       CASE WHEN (SELECT sum(degree * (degree - 1) // 2) FROM deg) > 0
            THEN 3.0 * tri.triangles / (SELECT sum(degree * (degree - 1) // 2) FROM deg) END AS coeff
FROM tri

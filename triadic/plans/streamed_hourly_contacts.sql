-- Distinct other accounts per hour; those that occur only in late rows apart.
WITH contacts AS (
    SELECT date_trunc('hour', seen_at) AS hour, src AS id, dst AS other, CAST(loaded_at AS DATE) - CAST(seen_at AS DATE) >= 2 AS late
    FROM links WHERE src <> dst
    UNION ALL
    SELECT date_trunc('hour', seen_at), dst, src, CAST(loaded_at AS DATE) - CAST(seen_at AS DATE) >= 2 FROM links WHERE src <> dst
), others AS (
    SELECT hour, id, other, bool_and(late) AS late FROM contacts GROUP BY ALL
)
SELECT CAST(hour AS TIMESTAMP) AS hour, id, count(*) FILTER (NOT late) AS n_contacts, count(*) FILTER (late) AS n_late_contacts FROM others GROUP BY ALL

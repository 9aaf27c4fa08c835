-- Rows, late rows, largest delay and pairs first seen through a late row, per UTC load date.
WITH r AS (
    SELECT src, dst, seen_at, loaded_at, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS DATE) AS load_date,
           CAST(CAST(DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS DATE) - CAST(DATE '1970-01-01' + CAST(floor(epoch_us(seen_at) / 86400000000) AS INTEGER) AS DATE) AS BIGINT) AS delay
    FROM links
),
first_rows AS (
    SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, arg_min(load_date, (seen_at, loaded_at)) AS load_date,
           arg_min(delay, (seen_at, loaded_at)) AS delay
    FROM r WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    GROUP BY 1, 2
),
late_new AS (SELECT load_date, count(*) AS n FROM first_rows WHERE delay >= 2 GROUP BY load_date)
SELECT r.load_date, count(*) AS n_rows, count(*) FILTER (WHERE delay >= 2) AS n_late, max(delay) AS max_delay,
       coalesce(any_value(late_new.n), 0) AS n_late_new_edges
FROM r LEFT JOIN late_new ON r.load_date = late_new.load_date
GROUP BY r.load_date

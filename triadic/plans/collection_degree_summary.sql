-- Size and degree profile of every catalogued graph after simplification.
WITH g AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src <> dst
),
deg AS (
    SELECT graph_id, id, count(*) AS degree
    FROM (SELECT graph_id, src AS id FROM g UNION ALL SELECT graph_id, dst AS id FROM g) AS ends
    GROUP BY graph_id, id
),
tri AS (
    SELECT e1.graph_id, e1.src AS a, e1.dst AS b, e2.dst AS c
    FROM g AS e1
    JOIN g AS e2 ON e1.graph_id = e2.graph_id AND e1.src = e2.src AND e1.dst < e2.dst
    JOIN g AS e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.dst AND e3.dst = e2.dst
),
per_graph AS (
    SELECT graph_id, count(*) AS n_vertices, CAST(sum(degree) // 2 AS BIGINT) AS n_edges, max(degree) AS max_degree,
           CAST(sum(degree * (degree - 1) // 2) AS BIGINT) AS n_wedges
    FROM deg GROUP BY graph_id
),
raw AS (SELECT graph_id, count(*) AS n_raw_rows FROM graph_edges GROUP BY graph_id)
SELECT c.graph_id, c.family, coalesce(p.n_vertices, 0) AS n_vertices, coalesce(p.n_edges, 0) AS n_edges,
       coalesce(p.max_degree, 0) AS max_degree, coalesce(p.n_wedges, 0) AS n_wedges, coalesce(raw.n_raw_rows, 0) AS n_raw_rows
FROM graph_catalog AS c
LEFT JOIN per_graph AS p ON c.graph_id = p.graph_id
LEFT JOIN raw ON c.graph_id = raw.graph_id

-- Expects CTEs: P (AUTHORID, segment_column, segment) and C (AUTHORID, trend keys in key1, key2).
pop AS (SELECT segment_column, segment, count(*) AS n FROM P WHERE segment IS NOT NULL GROUP BY 1, 2),
popshare AS (SELECT segment_column, segment, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY segment_column) AS overall_share FROM pop),
cols AS (SELECT DISTINCT segment_column FROM P),
j AS (
    SELECT c.key1, c.key2, k.segment_column, p.segment
    FROM C c CROSS JOIN cols k
    LEFT JOIN P p ON c.AUTHORID = p.AUTHORID AND p.segment_column = k.segment_column
),
tot AS (SELECT key1, key2, segment_column, count(*) AS Total, count(segment) AS segtot FROM j GROUP BY 1, 2, 3),
cnt AS (SELECT key1, key2, segment_column, segment, count(*) AS k FROM j WHERE segment IS NOT NULL GROUP BY 1, 2, 3, 4),
long AS (
    SELECT t.key1, t.key2, t.segment_column, ps.segment,
           coalesce(CAST(cnt.k AS DOUBLE) / nullif(t.segtot, 0), 0.0) AS share, ps.overall_share, t.Total
    FROM tot t JOIN popshare ps ON ps.segment_column = t.segment_column
    LEFT JOIN cnt ON cnt.key1 = t.key1 AND cnt.key2 IS NOT DISTINCT FROM t.key2
                 AND cnt.segment_column = t.segment_column AND cnt.segment = ps.segment
),
scored AS (
    SELECT *, share / overall_share AS lift,
           max(CASE WHEN share > 0 THEN share / overall_share END) OVER (PARTITION BY key1, key2, segment_column) AS max_lift
    FROM long
)

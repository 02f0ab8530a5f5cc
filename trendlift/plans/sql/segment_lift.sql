WITH p AS ({{_author_table}}),
pop AS (SELECT BASELINE_SEGMENTATION AS segment, count(*) AS n FROM p WHERE BASELINE_SEGMENTATION IS NOT NULL GROUP BY 1),
popshare AS (SELECT segment, CAST(n AS DOUBLE) / sum(n) OVER () AS overall_share FROM pop),
j AS (SELECT p.BASELINE_SEGMENTATION AS segment FROM analyst_cohorts c LEFT JOIN p ON c.AUTHORID = p.AUTHORID
      WHERE c.trend_name = '23W_velvet'),
cnt AS (SELECT segment, count(*) AS k FROM j WHERE segment IS NOT NULL GROUP BY 1),
tot AS (SELECT count(segment) AS segtot FROM j),
r AS (
    SELECT ps.segment AS Segment,
           100.0 * coalesce(CAST(cnt.k AS DOUBLE) / nullif((SELECT segtot FROM tot), 0), 0.0) AS trend_pct,
           100.0 * ps.overall_share AS overall_pct
    FROM popshare ps LEFT JOIN cnt ON cnt.segment = ps.segment
)
SELECT Segment, trend_pct, overall_pct, trend_pct / overall_pct AS Lift,
       CAST(row_number() OVER (ORDER BY trend_pct / overall_pct DESC, Segment) AS INTEGER) AS position
FROM r

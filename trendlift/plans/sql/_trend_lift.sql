WITH p AS ({{_author_table}}),
pop AS (SELECT BASELINE_SEGMENTATION AS segment, count(*) AS n FROM p WHERE BASELINE_SEGMENTATION IS NOT NULL GROUP BY 1),
popshare AS (SELECT segment, CAST(n AS DOUBLE) / sum(n) OVER () AS overall_share FROM pop),
j AS (SELECT c.trend_name, p.BASELINE_SEGMENTATION AS segment FROM analyst_cohorts c LEFT JOIN p ON c.AUTHORID = p.AUTHORID),
tot AS (SELECT trend_name, count(*) AS Total, count(segment) AS segtot FROM j GROUP BY 1),
cnt AS (SELECT trend_name, segment, count(*) AS k FROM j WHERE segment IS NOT NULL GROUP BY 1, 2),
long AS (
    SELECT t.trend_name, ps.segment,
           coalesce(CAST(cnt.k AS DOUBLE) / nullif(t.segtot, 0), 0.0) AS share,
           ps.overall_share, t.Total
    FROM tot t CROSS JOIN popshare ps
    LEFT JOIN cnt ON cnt.trend_name = t.trend_name AND cnt.segment = ps.segment
)
SELECT trend_name, segment, share, overall_share, share / overall_share AS lift, Total FROM long

WITH members AS (SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts),
sizes AS (SELECT trend_name, count(*) AS n FROM members GROUP BY 1),
inter AS (
    SELECT a.trend_name AS trend_a, b.trend_name AS trend_b, count(*) AS k
    FROM members a JOIN members b ON a.AUTHORID = b.AUTHORID AND a.trend_name < b.trend_name GROUP BY 1, 2
)
SELECT sa.trend_name AS trend_a, sb.trend_name AS trend_b, CAST(coalesce(i.k, 0) AS BIGINT) AS intersection,
       CAST(sa.n + sb.n - coalesce(i.k, 0) AS BIGINT) AS union_size,
       CAST(coalesce(i.k, 0) AS DOUBLE) / (sa.n + sb.n - coalesce(i.k, 0)) AS jaccard
FROM sizes sa JOIN sizes sb ON sa.trend_name < sb.trend_name
LEFT JOIN inter i ON i.trend_a = sa.trend_name AND i.trend_b = sb.trend_name

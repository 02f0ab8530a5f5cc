WITH p AS ({{_author_table}}),
seg AS (SELECT DISTINCT AUTHORID, BASELINE_SEGMENTATION AS segment FROM p WHERE BASELINE_SEGMENTATION IS NOT NULL),
sizes AS (SELECT segment, count(*) AS segment_size FROM seg GROUP BY 1),
members AS (SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts),
tsize AS (SELECT trend_name, count(*) AS trend_size FROM members GROUP BY 1),
inter AS (SELECT m.trend_name, s.segment, count(*) AS k FROM members m JOIN seg s ON m.AUTHORID = s.AUTHORID GROUP BY 1, 2)
SELECT t.trend_name, z.segment, CAST(coalesce(i.k, 0) AS BIGINT) AS intersection,
       CAST(t.trend_size + z.segment_size - coalesce(i.k, 0) AS BIGINT) AS union_size,
       CAST(coalesce(i.k, 0) AS DOUBLE) / (t.trend_size + z.segment_size - coalesce(i.k, 0)) AS jaccard
FROM tsize t CROSS JOIN sizes z LEFT JOIN inter i ON i.trend_name = t.trend_name AND i.segment = z.segment

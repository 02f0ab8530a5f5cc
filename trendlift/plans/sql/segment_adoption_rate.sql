WITH p AS ({{_author_table}}),
seg AS (SELECT DISTINCT AUTHORID, BASELINE_SEGMENTATION AS segment FROM p WHERE BASELINE_SEGMENTATION IS NOT NULL),
sizes AS (SELECT segment, count(*) AS segment_size FROM seg GROUP BY 1),
members AS (SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts),
adopt AS (SELECT m.trend_name, s.segment, count(*) AS adopters FROM members m JOIN seg s ON m.AUTHORID = s.AUTHORID GROUP BY 1, 2),
grid AS (SELECT t.trend_name, z.segment, z.segment_size FROM (SELECT DISTINCT trend_name FROM members) t CROSS JOIN sizes z)
SELECT g.trend_name, g.segment, CAST(coalesce(a.adopters, 0) AS BIGINT) AS adopters, g.segment_size,
       CAST(coalesce(a.adopters, 0) AS DOUBLE) / g.segment_size AS adoption_rate
FROM grid g LEFT JOIN adopt a ON a.trend_name = g.trend_name AND a.segment = g.segment

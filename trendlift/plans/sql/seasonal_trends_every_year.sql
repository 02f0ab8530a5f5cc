WITH s AS ({{_typed_diffs}}),
p AS (
    SELECT LABEL_NAME, s,
           CAST(substr(month_year, 1, 4) AS INTEGER) AS y, CAST(substr(month_year, 6, 2) AS INTEGER) AS m
    FROM s WHERE TYPE = 'pattern'
),
q AS (
    SELECT LABEL_NAME, s,
           CASE WHEN m = 1 THEN y - 1 ELSE y END AS season_year,
           CASE WHEN m IN (6, 7, 8) THEN 1 WHEN m IN (11, 12, 1) THEN 2 END AS period
    FROM p
),
agg AS (
    SELECT LABEL_NAME, season_year,
           count(*) FILTER (WHERE period = 1) AS c1, count(*) FILTER (WHERE period = 2) AS c2,
           avg(s) FILTER (WHERE period = 1) AS m1, avg(s) FILTER (WHERE period = 2) AS m2
    FROM q WHERE period IS NOT NULL GROUP BY 1, 2
),
chosen AS (
    SELECT LABEL_NAME, season_year, m2 - m1 AS diff,
           CASE WHEN round(m2 - m1, 12) > 0.3 THEN 'W' WHEN round(m2 - m1, 12) < -0.3 THEN 'S' END AS tag
    FROM agg WHERE c1 > 0 AND c2 > 0
),
members AS (
    SELECT DISTINCT l.LABEL_NAME, p.AUTHORID
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE = 'pattern' AND l.LABEL_NAME IS NOT NULL
)
SELECT CAST(c.season_year AS INTEGER) AS season_year,
       lpad(CAST(c.season_year % 100 AS VARCHAR), 2, '0') || c.tag || '_' || c.LABEL_NAME AS trend_name,
       c.LABEL_NAME, c.diff, m.AUTHORID
FROM chosen c JOIN members m ON c.LABEL_NAME = m.LABEL_NAME
WHERE c.tag IS NOT NULL

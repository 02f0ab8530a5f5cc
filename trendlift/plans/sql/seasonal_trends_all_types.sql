WITH s AS ({{_typed_diffs}}),
agg AS (
    SELECT TYPE, LABEL_NAME,
           avg(s) FILTER (WHERE month_year IN ('2023-06', '2023-07', '2023-08')) AS m1,
           avg(s) FILTER (WHERE month_year IN ('2023-11', '2023-12', '2024-01')) AS m2
    FROM s GROUP BY 1, 2
),
chosen AS (
    SELECT TYPE, LABEL_NAME,
           CASE WHEN round(m2 - m1, 12) > 0.3 THEN '23W' WHEN round(m2 - m1, 12) < -0.3 THEN '23S' END AS tag
    FROM agg
),
members AS (
    SELECT DISTINCT l.TYPE, l.LABEL_NAME, p.AUTHORID
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL
)
SELECT c.TYPE, c.TYPE || '/' || c.tag || '_' || c.LABEL_NAME AS trend_name, c.LABEL_NAME, m.AUTHORID
FROM chosen c JOIN members m ON c.TYPE = m.TYPE AND c.LABEL_NAME = m.LABEL_NAME
WHERE c.tag IS NOT NULL

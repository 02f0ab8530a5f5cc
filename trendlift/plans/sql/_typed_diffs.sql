WITH r AS (
    SELECT l.TYPE, strftime(p.POST_PUBLICATION_DATE, '%Y-%m') AS month_year, l.LABEL_NAME
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL AND p.POST_PUBLICATION_DATE IS NOT NULL
),
months AS (SELECT DISTINCT TYPE, month_year FROM r),
labels AS (SELECT DISTINCT TYPE, LABEL_NAME FROM r),
counts AS (SELECT TYPE, month_year, LABEL_NAME, count(*) AS n FROM r GROUP BY 1, 2, 3),
grid AS (
    SELECT m.TYPE, m.month_year, l.LABEL_NAME, coalesce(c.n, 0) AS n
    FROM months m JOIN labels l ON m.TYPE = l.TYPE
    LEFT JOIN counts c ON c.TYPE = m.TYPE AND c.month_year = m.month_year AND c.LABEL_NAME = l.LABEL_NAME
),
b AS (SELECT *, min(n) OVER (PARTITION BY TYPE, LABEL_NAME) AS lo, max(n) OVER (PARTITION BY TYPE, LABEL_NAME) AS hi FROM grid),
scaled AS (SELECT TYPE, month_year, LABEL_NAME, CASE WHEN hi = lo THEN 0.0 ELSE CAST(n - lo AS DOUBLE) / (hi - lo) END AS s FROM b)
SELECT * FROM scaled

WITH r AS ({{_pattern_grid}}),
months AS (SELECT DISTINCT month_year FROM r),
labels AS (SELECT DISTINCT LABEL_NAME FROM r),
counts AS (SELECT month_year, LABEL_NAME, count(*) AS n FROM r GROUP BY 1, 2),
grid AS (
    SELECT m.month_year, l.LABEL_NAME, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM months m CROSS JOIN labels l
    LEFT JOIN counts c ON c.month_year = m.month_year AND c.LABEL_NAME = l.LABEL_NAME
),
bounds AS (SELECT *, min(n) OVER (PARTITION BY LABEL_NAME) AS lo, max(n) OVER (PARTITION BY LABEL_NAME) AS hi FROM grid)
SELECT month_year, LABEL_NAME, n,
       CASE WHEN hi = lo THEN 0.0 ELSE CAST(n - lo AS DOUBLE) / (hi - lo) END AS scaled
FROM bounds

WITH raw AS ({{_pattern_diffs}}),
grid AS ({{_pattern_scaled}}),
banded AS ({{segment_by_followers}}),
member AS (SELECT DISTINCT AUTHORID, BASELINE_SEGMENTATION AS segment FROM banded WHERE BASELINE_SEGMENTATION IS NOT NULL),
target AS (
    SELECT BASELINE_SEGMENTATION AS segment, count(*) / sum(count(*)) OVER () AS weight
    FROM banded WHERE BASELINE_SEGMENTATION IS NOT NULL GROUP BY 1
), post AS (
    SELECT DISTINCT strftime(POST_PUBLICATION_DATE, '%Y-%m') AS month_year, segment, AUTHORID, TYPE, LABEL_NAME
    FROM ({{_labelled_posts}}) JOIN member USING (AUTHORID) WHERE POST_PUBLICATION_DATE IS NOT NULL
),
active AS (SELECT month_year, segment, count(DISTINCT AUTHORID) AS everyone FROM post GROUP BY 1, 2),
posted AS (SELECT month_year, segment, LABEL_NAME, count(DISTINCT AUTHORID) AS authors FROM post WHERE TYPE = 'pattern' GROUP BY 1, 2, 3),
adjusted AS (
    SELECT g.month_year, g.LABEL_NAME,
           coalesce(round(sum(weight * coalesce(authors, 0) / everyone) / sum(CASE WHEN everyone IS NOT NULL THEN weight END), 12), 0) AS x
    FROM grid g CROSS JOIN target t
    LEFT JOIN active a ON a.month_year = g.month_year AND a.segment = t.segment
    LEFT JOIN posted p ON p.month_year = g.month_year AND p.segment = t.segment AND p.LABEL_NAME = g.LABEL_NAME
    GROUP BY 1, 2
),
bounds AS (SELECT *, min(x) OVER (PARTITION BY LABEL_NAME) AS lo, max(x) OVER (PARTITION BY LABEL_NAME) AS hi FROM adjusted),
scaled AS (SELECT month_year, LABEL_NAME, CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS s FROM bounds),
differences AS (
    SELECT LABEL_NAME, avg(s) FILTER (WHERE month_year IN ('2023-11', '2023-12', '2024-01'))
                       - avg(s) FILTER (WHERE month_year IN ('2023-06', '2023-07', '2023-08')) AS d
    FROM scaled GROUP BY 1
)
SELECT LABEL_NAME, diff, tag, d AS adjusted_diff,
       CASE WHEN round(d, 12) > 0.3 THEN '23W' WHEN round(d, 12) < -0.3 THEN '23S' END AS adjusted_tag
FROM raw JOIN differences USING (LABEL_NAME)

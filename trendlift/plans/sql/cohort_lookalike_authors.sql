WITH profile AS MATERIALIZED ({{_author_profiles}}),
authors AS (SELECT DISTINCT AUTHORID FROM profile),
means AS (SELECT TYPE, LABEL_NAME, sum(portion) / (SELECT count(*) FROM authors) AS mean FROM profile GROUP BY 1, 2),
centred AS MATERIALIZED (
    SELECT a.AUTHORID, m.TYPE, m.LABEL_NAME, coalesce(p.portion, 0) - m.mean AS x
    FROM authors a CROSS JOIN means m
    LEFT JOIN profile p ON p.AUTHORID = a.AUTHORID AND p.TYPE = m.TYPE AND p.LABEL_NAME = m.LABEL_NAME
),
members AS (SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts),
trend AS (SELECT trend_name, TYPE, LABEL_NAME, avg(x) AS y FROM centred JOIN members USING (AUTHORID) GROUP BY 1, 2, 3),
scored AS (
    SELECT trend_name, AUTHORID, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity
    FROM centred JOIN trend USING (TYPE, LABEL_NAME)
    GROUP BY 1, 2 HAVING sum(x * x) > 1e-14 AND sum(y * y) > 1e-14
),
ranked AS (
    SELECT s.trend_name, CAST(row_number() OVER (PARTITION BY s.trend_name ORDER BY round(similarity, 9) DESC, s.AUTHORID) AS INTEGER) AS rank,
           s.AUTHORID, similarity
    FROM scored s ANTI JOIN members m ON m.trend_name = s.trend_name AND m.AUTHORID = s.AUTHORID
)
SELECT * FROM ranked WHERE rank <= 100

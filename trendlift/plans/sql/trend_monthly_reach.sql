WITH members AS (SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts),
sizes AS (SELECT trend_name, count(*) AS members FROM members GROUP BY 1),
active AS (
    SELECT DISTINCT AUTHORID, strftime(POST_PUBLICATION_DATE, '%Y-%m') AS month_year
    FROM mart_images_of_posts WHERE POST_PUBLICATION_DATE IS NOT NULL
),
reach AS (
    SELECT m.trend_name, a.month_year, count(*) AS active_members
    FROM members m JOIN active a ON m.AUTHORID = a.AUTHORID GROUP BY 1, 2
)
SELECT r.trend_name, r.month_year, r.active_members, s.members, CAST(r.active_members AS DOUBLE) / s.members AS reach
FROM reach r JOIN sizes s ON r.trend_name = s.trend_name

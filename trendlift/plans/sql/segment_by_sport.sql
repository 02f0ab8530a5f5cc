WITH p AS ({{_author_table}})
SELECT AUTHORID, PROP_SPORT_POSTS,
       CASE WHEN PROP_SPORT_POSTS = 0 THEN 'NONE'
            WHEN PROP_SPORT_POSTS > 0 AND PROP_SPORT_POSTS <= CAST(1 AS DOUBLE) / 3 THEN 'LOW'
            WHEN PROP_SPORT_POSTS >= CAST(2 AS DOUBLE) / 3 THEN 'HIGH'
            ELSE 'MEDIUM' END AS IS_SPORT
FROM p

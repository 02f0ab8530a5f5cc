WITH sport AS (SELECT unnest(labels) AS l FROM label_vocabulary WHERE group_name = 'object_detection_sport'),
merged AS ({{_merged_authors}}),
lp AS ({{_labelled_posts}}),
per_image AS (
    SELECT AUTHORID, IMAGE_ID, max(HAS_SPORT_ITEM) AS s,
           max(CASE WHEN TYPE = 'object_detection' AND coalesce(LABEL_NAME IN (SELECT l FROM sport), false) THEN 1 ELSE 0 END) AS ss
    FROM lp GROUP BY AUTHORID, IMAGE_ID),
counts AS (SELECT AUTHORID, count(*) AS t, sum(s) AS s, sum(ss) AS ss FROM per_image GROUP BY AUTHORID)
SELECT m.AUTHORID, coalesce(CAST(c.ss AS DOUBLE) / c.t, 0.0) AS PROP_SPORT_POSTS_STRICT,
       coalesce(CAST(c.s AS DOUBLE) / c.t, 0.0) AS PROP_SPORT_POSTS
FROM merged m LEFT JOIN counts c ON m.AUTHORID = c.AUTHORID

WITH p AS ({{_author_table}})
SELECT AUTHORID, PROP_COLLAB_POSTS, CASE WHEN PROP_COLLAB_POSTS >= 0.95 THEN 1 ELSE 0 END AS IS_COLLAB FROM p

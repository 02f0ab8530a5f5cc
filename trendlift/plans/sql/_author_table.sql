WITH merged AS (
    {{_merged_authors}}
), flagged AS (
    {{_flagged_posts}}
), labelled AS (
    {{_labelled_posts}}
), stats AS (
    SELECT AUTHORID,
           count(POST_ID) AS total_posts,
           avg(NB_LIKES) AS mean_likes,
           quantile_cont(CAST(NB_LIKES AS DOUBLE), 0.5) AS median_likes,
           max(NB_LIKES) AS max_likes,
           avg(COMMENT_COUNT) AS mean_comments,
           quantile_cont(CAST(COMMENT_COUNT AS DOUBLE), 0.5) AS median_comments,
           max(COMMENT_COUNT) AS max_comments,
           CAST(sum(IS_COLLAB) AS BIGINT) AS total_collabs
    FROM flagged GROUP BY AUTHORID
), per_image AS (
    SELECT AUTHORID, IMAGE_ID, max(IS_COLLAB) AS c, max(HAS_SPORT_ITEM) AS s FROM labelled GROUP BY AUTHORID, IMAGE_ID
), counts AS (
    SELECT AUTHORID, count(*) AS total_unique_images, sum(c) AS collab_unique_images, sum(s) AS sport_unique_images
    FROM per_image GROUP BY AUTHORID
)
SELECT m.AUTHORID, m.NB_FOLLOWERS,
       CASE WHEN m.NB_FOLLOWERS <= 12000 THEN 'MAINSTREAM'
            WHEN m.NB_FOLLOWERS <= 40000 THEN 'TRENDY'
            WHEN m.NB_FOLLOWERS > 40000 THEN 'EDGY' END AS BASELINE_SEGMENTATION,
       st.total_posts, st.mean_likes, st.median_likes, st.max_likes,
       st.mean_comments, st.median_comments, st.max_comments, st.total_collabs,
       coalesce(CAST(c.collab_unique_images AS DOUBLE) / c.total_unique_images, 0.0) AS PROP_COLLAB_POSTS,
       coalesce(CAST(c.sport_unique_images AS DOUBLE) / c.total_unique_images, 0.0) AS PROP_SPORT_POSTS
FROM merged m
LEFT JOIN stats st ON m.AUTHORID = st.AUTHORID
LEFT JOIN counts c ON m.AUTHORID = c.AUTHORID

WITH p AS ({{_author_table}})
SELECT AUTHORID, NB_FOLLOWERS, total_posts, mean_likes, median_likes, max_likes,
       mean_comments, median_comments, max_comments, total_collabs
FROM p

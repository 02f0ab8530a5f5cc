WITH lp AS ({{_labelled_posts}}),
per_image AS (SELECT AUTHORID, IMAGE_ID, max(IS_COLLAB) AS c, max(HAS_SPORT_ITEM) AS s FROM lp GROUP BY AUTHORID, IMAGE_ID)
SELECT AUTHORID, count(*) AS total_unique_images, CAST(sum(c) AS BIGINT) AS collab_unique_images,
       CAST(sum(s) AS BIGINT) AS sport_unique_images
FROM per_image GROUP BY AUTHORID

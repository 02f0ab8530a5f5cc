WITH lp AS ({{_labelled_posts}}),
per_image AS (
    SELECT AUTHORID, IMAGE_ID,
           max(CASE WHEN (TYPE, LABEL_NAME) IN (('shoe_brand', 'selvane'), ('shoe_brand', 'dravik'), ('shoe_brand', 'lumeo'),
                                             ('bag_brand', 'selvane'), ('bag_brand', 'ysolde')) THEN 1 ELSE 0 END) AS b
    FROM lp GROUP BY 1, 2
),
per_author AS (SELECT AUTHORID, CAST(sum(b) AS BIGINT) AS brand_images, count(*) AS total_images FROM per_image GROUP BY 1)
SELECT AUTHORID, brand_images, total_images, CAST(brand_images AS DOUBLE) / total_images AS brand_share
FROM per_author WHERE brand_images > 0

WITH A AS ({{_author_table}}),
P AS (SELECT AUTHORID, 'B' AS segment_column, BASELINE_SEGMENTATION AS segment FROM A),
C AS (
    SELECT DISTINCT p.AUTHORID, l.LABEL_NAME AS key1, strftime(p.POST_PUBLICATION_DATE, '%Y-%m') AS key2
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE = 'pattern' AND l.LABEL_NAME IS NOT NULL AND l.LABEL_NAME <> '' AND p.POST_PUBLICATION_DATE IS NOT NULL
),
{{_lift_long}}
SELECT key1 AS LABEL_NAME, key2 AS month_year, segment, share, overall_share, lift, Total FROM scored

SELECT l.IMAGE_ID, l.TYPE, l.LABEL_NAME,
       CASE WHEN l.IMAGE_ID IS NULL THEN 'null_image_id' ELSE 'unknown_image' END AS reason
FROM mart_images_labels l
WHERE l.IMAGE_ID IS NULL OR l.IMAGE_ID NOT IN (SELECT IMAGE_ID FROM mart_images_of_posts WHERE IMAGE_ID IS NOT NULL)

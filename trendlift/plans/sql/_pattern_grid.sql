SELECT strftime(p.POST_PUBLICATION_DATE, '%Y-%m') AS month_year, l.LABEL_NAME
FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
WHERE l.TYPE = 'pattern' AND l.LABEL_NAME IS NOT NULL AND p.POST_PUBLICATION_DATE IS NOT NULL

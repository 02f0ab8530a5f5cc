SELECT DISTINCT l.TYPE || '_' || l.LABEL_NAME AS trend_name, l.TYPE, l.LABEL_NAME, p.AUTHORID
FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
WHERE (l.TYPE, l.LABEL_NAME) IN (('pattern', 'velvet'), ('shoe', 'espadrille'), ('shoe_brand', 'kelmo'))

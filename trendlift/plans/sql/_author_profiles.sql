SELECT AUTHORID, TYPE, LABEL_NAME, count(DISTINCT IMAGE_ID) / any_value(images) AS portion
FROM ({{_labelled_posts}})
JOIN (
    SELECT AUTHORID, count(DISTINCT IMAGE_ID) AS images FROM ({{_labelled_posts}})
    WHERE TYPE IS NOT NULL AND LABEL_NAME <> '' GROUP BY 1
) USING (AUTHORID)
WHERE TYPE IS NOT NULL AND LABEL_NAME <> ''
GROUP BY 1, 2, 3

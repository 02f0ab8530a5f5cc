WITH c AS ({{_clothing_posts}})
SELECT DISTINCT TYPE, TYPE || '/' || LABEL_NAME AS trend_name, LABEL_NAME, AUTHORID
FROM c WHERE TYPE IS NOT NULL AND LABEL_NAME IS NOT NULL AND LABEL_NAME <> ''

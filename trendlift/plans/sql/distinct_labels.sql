WITH c AS ({{_clothing_posts}})
SELECT DISTINCT TYPE, LABEL_NAME FROM c WHERE TYPE = 'shoe_brand' AND LABEL_NAME IS NOT NULL AND LABEL_NAME <> ''

WITH lp AS ({{_labelled_posts}}),
clothing AS (SELECT unnest(labels) AS l FROM label_vocabulary WHERE group_name = 'object_detection_clothing')
SELECT * FROM lp
WHERE TYPE IS DISTINCT FROM 'object_detection' OR coalesce(LABEL_NAME IN (SELECT l FROM clothing), false)

WITH sport AS (
    SELECT unnest(labels) AS l FROM label_vocabulary WHERE group_name = 'object_detection_sport'
), flagged AS (
    {{_flagged_posts}}
), joined AS (
    SELECT f.*, l.TYPE, l.LABEL_NAME
    FROM flagged f JOIN mart_images_labels l ON f.IMAGE_ID = l.IMAGE_ID
), per_image AS (
    SELECT IMAGE_ID,
           max(CASE WHEN TYPE IS DISTINCT FROM 'object_detection'
                      OR coalesce(LABEL_NAME IN (SELECT l FROM sport), false) THEN 1 ELSE 0 END) AS HAS_SPORT_ITEM
    FROM joined GROUP BY IMAGE_ID
)
SELECT j.*, p.HAS_SPORT_ITEM FROM joined j JOIN per_image p ON j.IMAGE_ID = p.IMAGE_ID

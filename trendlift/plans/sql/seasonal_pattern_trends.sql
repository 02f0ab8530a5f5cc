WITH d AS ({{_pattern_diffs}}),
members AS (
    SELECT DISTINCT l.LABEL_NAME, p.AUTHORID
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE = 'pattern' AND l.LABEL_NAME IS NOT NULL
)
SELECT d.tag || '_' || d.LABEL_NAME AS trend_name, d.LABEL_NAME, m.AUTHORID
FROM d JOIN members m ON d.LABEL_NAME = m.LABEL_NAME
WHERE d.tag IS NOT NULL

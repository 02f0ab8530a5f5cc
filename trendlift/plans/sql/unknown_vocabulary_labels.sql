WITH groups AS (
    SELECT group_name, unnest(labels) AS label FROM label_vocabulary
    WHERE group_name NOT IN ('object_detection_clothing', 'object_detection_sport')
),
known AS (SELECT DISTINCT group_name AS TYPE, label AS LABEL_NAME FROM groups WHERE label IS NOT NULL),
types AS (SELECT DISTINCT group_name AS TYPE FROM groups),
unknown AS (
    SELECT l.* FROM mart_images_labels l
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.TYPE = l.TYPE AND k.LABEL_NAME = l.LABEL_NAME)
)
SELECT TYPE, LABEL_NAME,
       CASE WHEN TYPE IS NULL THEN 'null_type'
            WHEN TYPE NOT IN (SELECT TYPE FROM types) THEN 'unknown_type'
            WHEN LABEL_NAME IS NULL THEN 'null_label'
            WHEN regexp_matches(LABEL_NAME, '^\s*$') THEN 'empty_label'
            ELSE 'not_in_vocabulary' END AS reason,
       count(*) AS n_rows, count(DISTINCT IMAGE_ID) AS n_images
FROM unknown GROUP BY 1, 2, 3

WITH A AS ({{_author_table}}),
starts AS (
    SELECT l.TYPE, l.LABEL_NAME, p.AUTHORID, min(p.POST_PUBLICATION_DATE) AS start
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL AND l.LABEL_NAME <> '' AND p.POST_PUBLICATION_DATE IS NOT NULL
    GROUP BY 1, 2, 3
),
seg AS (SELECT DISTINCT AUTHORID, BASELINE_SEGMENTATION AS segment FROM A WHERE BASELINE_SEGMENTATION IS NOT NULL),
by_segment AS (
    SELECT TYPE, LABEL_NAME, segment, count(*) AS adopters, quantile_disc(start, 0.5) AS half_adopted_at
    FROM starts JOIN seg USING (AUTHORID) GROUP BY 1, 2, 3
),
overall AS (
    SELECT TYPE, LABEL_NAME, quantile_disc(start, 0.5) AS half
    FROM starts WHERE AUTHORID IN (SELECT AUTHORID FROM seg) GROUP BY 1, 2
)
SELECT TYPE, LABEL_NAME, segment, adopters, half_adopted_at, (epoch_us(half) - epoch_us(half_adopted_at)) / 86400000000.0 AS lead_days
FROM by_segment JOIN overall USING (TYPE, LABEL_NAME)

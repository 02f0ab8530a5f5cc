WITH post_ids AS (SELECT DISTINCT IMAGE_ID FROM mart_images_of_posts WHERE IMAGE_ID IS NOT NULL),
label_ids AS (SELECT DISTINCT IMAGE_ID FROM mart_images_labels WHERE IMAGE_ID IS NOT NULL)
SELECT 'mart_authors' AS table_name, 'rows' AS "check", count(*) AS value FROM mart_authors
UNION ALL SELECT 'mart_authors', 'repeated_rows', (SELECT count(*) FROM mart_authors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mart_authors))
UNION ALL SELECT 'mart_authors', 'null_key', count(*) FILTER (WHERE AUTHORID IS NULL) FROM mart_authors
UNION ALL SELECT 'mart_authors', 'nan_followers', count(*) FILTER (WHERE isnan(NB_FOLLOWERS)) FROM mart_authors
UNION ALL SELECT 'mart_authors', 'null_followers', count(*) FILTER (WHERE NB_FOLLOWERS IS NULL) FROM mart_authors
UNION ALL SELECT 'mart_authors_segmentations', 'rows', count(*) FROM mart_authors_segmentations
UNION ALL SELECT 'mart_authors_segmentations', 'repeated_rows', (SELECT count(*) FROM mart_authors_segmentations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mart_authors_segmentations))
UNION ALL SELECT 'mart_authors_segmentations', 'null_key', count(*) FILTER (WHERE AUTHORID IS NULL) FROM mart_authors_segmentations
UNION ALL SELECT 'mart_authors_segmentations', 'null_followers', count(*) FILTER (WHERE NB_FOLLOWERS IS NULL) FROM mart_authors_segmentations
UNION ALL SELECT 'mart_authors_segmentations', 'unparsable_followers',
    count(*) FILTER (WHERE NB_FOLLOWERS IS NOT NULL AND NOT regexp_matches(trim(NB_FOLLOWERS), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'))
    FROM mart_authors_segmentations
UNION ALL SELECT 'mart_images_of_posts', 'rows', count(*) FROM mart_images_of_posts
UNION ALL SELECT 'mart_images_of_posts', 'repeated_rows', (SELECT count(*) FROM mart_images_of_posts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mart_images_of_posts))
UNION ALL SELECT 'mart_images_of_posts', 'null_key', count(*) FILTER (WHERE IMAGE_ID IS NULL) FROM mart_images_of_posts
UNION ALL SELECT 'mart_images_of_posts', 'unlabelled_images', count(*) FROM post_ids WHERE IMAGE_ID NOT IN (SELECT IMAGE_ID FROM label_ids)
UNION ALL SELECT 'mart_images_labels', 'rows', count(*) FROM mart_images_labels
UNION ALL SELECT 'mart_images_labels', 'repeated_rows', (SELECT count(*) FROM mart_images_labels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mart_images_labels))
UNION ALL SELECT 'mart_images_labels', 'null_key', count(*) FILTER (WHERE IMAGE_ID IS NULL) FROM mart_images_labels
UNION ALL SELECT 'mart_images_labels', 'orphan_labels', count(*) FROM mart_images_labels
    WHERE IMAGE_ID IS NULL OR IMAGE_ID NOT IN (SELECT IMAGE_ID FROM post_ids)

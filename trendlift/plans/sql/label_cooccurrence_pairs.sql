WITH lp AS ({{_labelled_posts}}),
items AS (
    SELECT DISTINCT IMAGE_ID, AUTHORID, TYPE || ':' || LABEL_NAME AS item
    FROM lp WHERE TYPE IS NOT NULL AND LABEL_NAME IS NOT NULL AND LABEL_NAME <> ''
)
SELECT a.item AS item_a, b.item AS item_b, count(DISTINCT a.IMAGE_ID) AS n_images, count(DISTINCT a.AUTHORID) AS n_authors
FROM items a JOIN items b ON a.IMAGE_ID = b.IMAGE_ID AND a.item < b.item
GROUP BY 1, 2

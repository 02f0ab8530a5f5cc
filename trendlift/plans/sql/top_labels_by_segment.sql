WITH A AS ({{_author_table}}),
posters AS (
    SELECT DISTINCT l.TYPE, l.LABEL_NAME, p.AUTHORID
    FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID
    WHERE l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL AND l.LABEL_NAME <> ''
),
seg AS (SELECT DISTINCT AUTHORID, BASELINE_SEGMENTATION AS segment FROM A WHERE BASELINE_SEGMENTATION IS NOT NULL),
anyseg AS (SELECT DISTINCT AUTHORID FROM seg),
sizes AS (SELECT segment, count(*) AS seg_size FROM seg GROUP BY 1),
nseg AS (SELECT p.TYPE, p.LABEL_NAME, s.segment, count(*) AS n_seg FROM posters p JOIN seg s ON p.AUTHORID = s.AUTHORID GROUP BY 1, 2, 3),
nall AS (SELECT p.TYPE, p.LABEL_NAME, count(*) AS n_all FROM posters p JOIN anyseg a ON p.AUTHORID = a.AUTHORID GROUP BY 1, 2),
scored AS (
    SELECT n.segment, n.TYPE, n.LABEL_NAME, n.n_seg,
           CAST(n.n_seg AS DOUBLE) / z.seg_size AS seg_rate,
           CAST(a.n_all AS DOUBLE) / (SELECT count(*) FROM anyseg) AS all_rate
    FROM nseg n JOIN sizes z ON n.segment = z.segment JOIN nall a ON a.TYPE = n.TYPE AND a.LABEL_NAME = n.LABEL_NAME
),
ranked AS (
    SELECT *, seg_rate / all_rate AS lift,
           row_number() OVER (PARTITION BY segment ORDER BY round(seg_rate / all_rate, 10) DESC, n_seg DESC, TYPE, LABEL_NAME) AS rank
    FROM scored
)
SELECT segment, CAST(rank AS INTEGER) AS rank, TYPE, LABEL_NAME, n_seg, seg_rate, all_rate, lift FROM ranked WHERE rank <= 20

WITH p AS ({{_author_table}}),
c AS (SELECT BASELINE_SEGMENTATION AS segment, count(*) AS n FROM p WHERE BASELINE_SEGMENTATION IS NOT NULL GROUP BY 1)
SELECT segment, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM c

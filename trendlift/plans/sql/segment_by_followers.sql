WITH merged AS ({{_merged_authors}})
SELECT AUTHORID, NB_FOLLOWERS,
       CASE WHEN NB_FOLLOWERS <= 12000 THEN 'MAINSTREAM'
            WHEN NB_FOLLOWERS <= 40000 THEN 'TRENDY'
            WHEN NB_FOLLOWERS > 40000 THEN 'EDGY' END AS BASELINE_SEGMENTATION
FROM merged

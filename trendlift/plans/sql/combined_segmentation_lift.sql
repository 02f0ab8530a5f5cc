WITH A AS ({{_author_table}}),
P AS (
    SELECT AUTHORID, 'C' AS segment_column,
           CASE WHEN BASELINE_SEGMENTATION IS NOT NULL THEN
               BASELINE_SEGMENTATION || '|' || (CASE WHEN PROP_COLLAB_POSTS >= 0.95 THEN '1' ELSE '0' END) || '|' ||
               (CASE WHEN PROP_SPORT_POSTS = 0 THEN 'NONE'
                     WHEN PROP_SPORT_POSTS > 0 AND PROP_SPORT_POSTS <= CAST(1 AS DOUBLE) / 3 THEN 'LOW'
                     WHEN PROP_SPORT_POSTS >= CAST(2 AS DOUBLE) / 3 THEN 'HIGH' ELSE 'MEDIUM' END) END AS segment
    FROM A
),
C AS (SELECT AUTHORID, trend_name AS key1, NULL AS key2 FROM analyst_cohorts),
{{_lift_long}}
SELECT key1 AS trend_name, segment, share, overall_share, lift, Total FROM scored

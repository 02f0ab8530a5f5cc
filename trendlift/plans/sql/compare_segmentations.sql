WITH A AS ({{_author_table}}),
P AS (
    SELECT AUTHORID, 'BASELINE_SEGMENTATION' AS segment_column, BASELINE_SEGMENTATION AS segment FROM A
    UNION ALL SELECT AUTHORID, 'IS_COLLAB', CASE WHEN PROP_COLLAB_POSTS >= 0.95 THEN '1' ELSE '0' END FROM A
    UNION ALL SELECT AUTHORID, 'IS_SPORT',
        CASE WHEN PROP_SPORT_POSTS = 0 THEN 'NONE'
             WHEN PROP_SPORT_POSTS > 0 AND PROP_SPORT_POSTS <= CAST(1 AS DOUBLE) / 3 THEN 'LOW'
             WHEN PROP_SPORT_POSTS >= CAST(2 AS DOUBLE) / 3 THEN 'HIGH' ELSE 'MEDIUM' END FROM A
),
pt AS ({{seasonal_pattern_trends}}),
bt AS ({{label_type_trends}}),
C AS (
    SELECT AUTHORID, 'pattern' AS key1, trend_name AS key2 FROM pt
    UNION ALL SELECT AUTHORID, 'shoe_brand', trend_name FROM bt
),
{{_lift_long}}
SELECT segment_column, key1 AS trend_set, key2 AS trend_name, segment, share, lift, Total, max_lift FROM scored

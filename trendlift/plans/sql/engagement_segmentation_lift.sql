WITH A AS ({{_author_table}}),
rated AS (SELECT AUTHORID, CASE WHEN NB_FOLLOWERS > 0 THEN round(mean_likes / NB_FOLLOWERS, 12) END AS rate FROM A),
ranked AS (SELECT *, rank() OVER (ORDER BY rate) - 1 AS lower, count(*) OVER () AS n FROM rated WHERE rate IS NOT NULL),
P AS (
    SELECT AUTHORID, 'ENGAGEMENT_SEGMENT' AS segment_column,
           CASE WHEN 3 * lower < n THEN 'LOW' WHEN 3 * lower < 2 * n THEN 'MEDIUM' ELSE 'HIGH' END AS segment
    FROM ranked
    UNION ALL SELECT AUTHORID, 'ENGAGEMENT_SEGMENT', NULL FROM rated WHERE rate IS NULL
),
pt AS ({{seasonal_pattern_trends}}),
bt AS ({{label_type_trends}}),
C AS (
    SELECT AUTHORID, 'pattern' AS key1, trend_name AS key2 FROM pt
    UNION ALL SELECT AUTHORID, 'shoe_brand', trend_name FROM bt
),
{{_lift_long}}
SELECT key1 AS trend_set, key2 AS trend_name, segment, share, overall_share, share / overall_share AS lift, Total, max_lift FROM scored

WITH A AS ({{_author_table}}),
P AS (SELECT AUTHORID, 'B' AS segment_column, BASELINE_SEGMENTATION AS segment FROM A),
pt AS ({{seasonal_pattern_trends}}),
C AS (SELECT AUTHORID, trend_name AS key1, NULL AS key2 FROM pt),
{{_lift_long}},
card AS (
    SELECT key1 AS trend_name,
           coalesce(max(share) FILTER (WHERE segment = 'EDGY'), 0.0) AS BASELINE_SEGMENTATION_EDGY,
           coalesce(max(lift) FILTER (WHERE segment = 'EDGY'), 0.0) AS BASELINE_SEGMENTATION_EDGY_lift,
           coalesce(max(share) FILTER (WHERE segment = 'MAINSTREAM'), 0.0) AS BASELINE_SEGMENTATION_MAINSTREAM,
           coalesce(max(lift) FILTER (WHERE segment = 'MAINSTREAM'), 0.0) AS BASELINE_SEGMENTATION_MAINSTREAM_lift,
           coalesce(max(share) FILTER (WHERE segment = 'TRENDY'), 0.0) AS BASELINE_SEGMENTATION_TRENDY,
           coalesce(max(lift) FILTER (WHERE segment = 'TRENDY'), 0.0) AS BASELINE_SEGMENTATION_TRENDY_lift,
           CAST(max(Total) AS BIGINT) AS Total, max(max_lift) AS max_lift
    FROM scored GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY max_lift DESC NULLS LAST, trend_name) AS INTEGER) AS rank FROM card

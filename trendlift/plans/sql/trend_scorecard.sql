WITH l AS ({{_trend_lift}}),
card AS (
    SELECT trend_name,
           coalesce(max(share) FILTER (WHERE segment = 'EDGY'), 0.0) AS BASELINE_SEGMENTATION_EDGY,
           coalesce(max(lift) FILTER (WHERE segment = 'EDGY'), 0.0) AS BASELINE_SEGMENTATION_EDGY_lift,
           coalesce(max(share) FILTER (WHERE segment = 'MAINSTREAM'), 0.0) AS BASELINE_SEGMENTATION_MAINSTREAM,
           coalesce(max(lift) FILTER (WHERE segment = 'MAINSTREAM'), 0.0) AS BASELINE_SEGMENTATION_MAINSTREAM_lift,
           coalesce(max(share) FILTER (WHERE segment = 'TRENDY'), 0.0) AS BASELINE_SEGMENTATION_TRENDY,
           coalesce(max(lift) FILTER (WHERE segment = 'TRENDY'), 0.0) AS BASELINE_SEGMENTATION_TRENDY_lift,
           CAST(max(Total) AS BIGINT) AS Total,
           max(lift) FILTER (WHERE share > 0) AS max_lift
    FROM l GROUP BY trend_name
)
SELECT *, CAST(row_number() OVER (ORDER BY max_lift DESC NULLS LAST, trend_name) AS INTEGER) AS rank FROM card

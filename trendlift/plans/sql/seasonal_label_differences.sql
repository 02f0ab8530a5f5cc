WITH d AS ({{_pattern_diffs}})
SELECT LABEL_NAME, p1_months, p2_months, diff, tag,
       CAST(row_number() OVER (ORDER BY diff ASC NULLS LAST, LABEL_NAME) AS INTEGER) AS position
FROM d

WITH s AS ({{_pattern_scaled}}) SELECT month_year, LABEL_NAME, n FROM s

WITH s AS ({{_pattern_scaled}}),
agg AS (
    SELECT LABEL_NAME,
           CAST(count(*) FILTER (WHERE month_year IN ('2023-06', '2023-07', '2023-08')) AS INTEGER) AS p1_months,
           CAST(count(*) FILTER (WHERE month_year IN ('2023-11', '2023-12', '2024-01')) AS INTEGER) AS p2_months,
           avg(scaled) FILTER (WHERE month_year IN ('2023-06', '2023-07', '2023-08')) AS m1,
           avg(scaled) FILTER (WHERE month_year IN ('2023-11', '2023-12', '2024-01')) AS m2
    FROM s GROUP BY LABEL_NAME
)
SELECT LABEL_NAME, p1_months, p2_months, m2 - m1 AS diff,
       CASE WHEN round(m2 - m1, 12) > 0.3 THEN '23W' WHEN round(m2 - m1, 12) < -0.3 THEN '23S' END AS tag
FROM agg

WITH p AS ({{_merged_authors}}),
cuts AS (
    SELECT lower_cut, upper_cut
    FROM (SELECT unnest([6000, 9000, 12000, 15000, 20000]) AS lower_cut)
    CROSS JOIN (SELECT unnest([30000, 40000, 60000, 100000]) AS upper_cut)
), banded AS (
    SELECT lower_cut, upper_cut, AUTHORID,
           CASE WHEN NB_FOLLOWERS <= lower_cut THEN 'MAINSTREAM' WHEN NB_FOLLOWERS <= upper_cut THEN 'TRENDY' ELSE 'EDGY' END AS segment
    FROM p CROSS JOIN cuts WHERE NB_FOLLOWERS IS NOT NULL
), population AS (
    SELECT lower_cut, upper_cut, segment, count(*) / sum(count(*)) OVER (PARTITION BY lower_cut, upper_cut) AS overall_share
    FROM banded GROUP BY 1, 2, 3
), trend AS (
    SELECT lower_cut, upper_cut, trend_name, segment, count(*) / sum(count(*)) OVER (PARTITION BY lower_cut, upper_cut, trend_name) AS share
    FROM analyst_cohorts JOIN banded USING (AUTHORID) GROUP BY 1, 2, 3, 4
), best AS (
    SELECT lower_cut, upper_cut, trend_name, max(share / overall_share) AS max_lift
    FROM trend JOIN population USING (lower_cut, upper_cut, segment) GROUP BY 1, 2, 3
), counted AS (
    SELECT lower_cut, upper_cut, count(trend_name) AS n_trends,
           count(*) FILTER (WHERE round(max_lift, 12) > 2) AS trends_above_2,
           count(*) FILTER (WHERE round(max_lift, 12) > 3) AS trends_above_3,
           avg(max_lift) AS mean_max_lift
    FROM cuts LEFT JOIN best USING (lower_cut, upper_cut) GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (
    ORDER BY trends_above_2 DESC, trends_above_3 DESC, round(mean_max_lift, 9) DESC NULLS LAST, lower_cut, upper_cut
) AS INTEGER) AS rank
FROM counted

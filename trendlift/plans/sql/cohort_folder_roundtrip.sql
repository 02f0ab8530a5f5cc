SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts

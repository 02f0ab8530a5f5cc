SELECT a.AUTHORID,
       coalesce(CASE WHEN isnan(a.NB_FOLLOWERS) THEN NULL ELSE a.NB_FOLLOWERS END,
                TRY_CAST(trim(s.NB_FOLLOWERS) AS DOUBLE)) AS NB_FOLLOWERS
FROM mart_authors a LEFT JOIN mart_authors_segmentations s ON a.AUTHORID = s.AUTHORID

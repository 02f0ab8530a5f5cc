WITH lp AS ({{_labelled_posts}}) SELECT * FROM lp WHERE HAS_SPORT_ITEM = 1

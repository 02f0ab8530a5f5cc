WITH p AS ({{_author_table}}) SELECT AUTHORID, NB_FOLLOWERS, PROP_COLLAB_POSTS, PROP_SPORT_POSTS FROM p

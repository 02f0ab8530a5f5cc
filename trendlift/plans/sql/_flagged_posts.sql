SELECT *,
       CAST(coalesce(regexp_matches(POST_CAPTION, 'sponsor|commercial partner', 'i'), false) AS INTEGER) AS IS_COLLAB
FROM mart_images_of_posts

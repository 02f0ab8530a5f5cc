{{_flagged_posts}}

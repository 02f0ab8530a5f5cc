{{_clothing_posts}}

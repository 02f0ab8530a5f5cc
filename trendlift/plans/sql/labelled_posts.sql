{{_labelled_posts}}

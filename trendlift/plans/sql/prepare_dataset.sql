{{_author_table}}

{{_merged_authors}}

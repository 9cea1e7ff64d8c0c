SELECT * FROM $tag_source_period

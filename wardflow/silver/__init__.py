"""Silver: typed, validated, deduplicated records, with every rejected row quarantined."""

list_filter(json_extract_string(j, [$1]), lambda found: found IS NOT NULL)[1]

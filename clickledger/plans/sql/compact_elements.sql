SELECT DISTINCT * EXCLUDE (loaded_at) FROM ad_elements

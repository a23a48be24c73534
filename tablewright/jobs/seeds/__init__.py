"""Jobs that process manually maintained CSV seed files."""

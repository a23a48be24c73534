"""Jobs that derive key, timestamp and string columns."""

"""Jobs that run data tests."""

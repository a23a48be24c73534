"""Projects: seeds, models, snapshots and tests that are built together from one entry point."""

"""Jobs that maintain, query and audit account history snapshots."""

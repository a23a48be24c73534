"""Jobs that incrementally load the order entries table from weekly batches."""

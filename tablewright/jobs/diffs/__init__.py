"""Jobs that compare the order entries table with its replica."""

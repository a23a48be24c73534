"""Jobs that report on relations and their columns."""

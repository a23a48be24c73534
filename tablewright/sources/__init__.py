"""Data sources: tables, batch feeds, CSV seeds, SQL databases and the catalog."""

"""Ready-made jobs for a wholesaler's data warehouse of order entries and accounts.

Each job takes ``(spark, folder)``, where ``folder`` contains one ``<table>.parquet`` per input
table, and returns a DataFrame. Jobs that write tables use a new schema in the shared checkpoint
directory. If a job can be expressed in plain SQL, a DuckDB reference query is stored next to its
module as ``<job>.sql``, and the tests compare the two results.
"""

"""Jobs that read sources and materialize models as tables and views."""

"""Table maintenance driven by Structured Streaming."""

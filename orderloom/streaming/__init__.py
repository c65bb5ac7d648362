"""The order load under Structured Streaming."""

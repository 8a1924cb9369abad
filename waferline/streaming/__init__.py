"""Structured Streaming jobs over the alarm feed and the workflow log."""

"""Structured Streaming jobs over the service logs and the decision log."""

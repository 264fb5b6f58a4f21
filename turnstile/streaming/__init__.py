"""Structured Streaming jobs over the delivery and article feeds."""

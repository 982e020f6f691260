"""Continuously updated jobs built on Structured Streaming."""

"""Structured Streaming jobs over the change-event topic and the feed captures."""

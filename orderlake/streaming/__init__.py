"""Structured Streaming jobs over an arriving order-line feed."""

"""Structured Streaming jobs over the raw order and order-line streams."""

"""Structured Streaming jobs over the transaction feed as it arrives."""

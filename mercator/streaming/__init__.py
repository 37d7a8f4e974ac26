"""Structured Streaming versions of the reports over arriving deliveries."""

"""Structured Streaming versions of the trip, bureau and scoring jobs."""

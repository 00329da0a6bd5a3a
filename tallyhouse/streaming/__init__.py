"""Structured Streaming jobs over the sync feeds, with exact results for arbitrarily late data."""

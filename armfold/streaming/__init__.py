"""Structured Streaming jobs: the continuous fold and the views kept from it."""

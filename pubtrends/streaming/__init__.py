"""Structured Streaming jobs: cleaning and monthly counts as crawls arrive."""

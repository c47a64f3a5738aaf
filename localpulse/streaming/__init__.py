"""Structured Streaming jobs that keep warehouse facts current from arriving export files."""

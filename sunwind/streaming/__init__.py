"""Structured Streaming jobs: topic to raw stream, raw to processed, live gold and live clean-up."""

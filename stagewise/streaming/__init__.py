"""Structured Streaming jobs: landing, keyed change stores, and the maintained summary."""

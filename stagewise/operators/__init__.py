"""Relational operators: interval building, range join, attribution, summaries."""

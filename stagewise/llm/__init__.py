"""Operators that turn raw text tables into training data: cleaning, de-duplication, scoring, tokens, packing."""

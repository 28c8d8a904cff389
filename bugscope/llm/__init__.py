"""Operators that prepare training text: mixing, tokens, duplicates, filters and scores."""

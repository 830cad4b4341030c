"""Operators that clean, judge, deduplicate and encode text for model training."""

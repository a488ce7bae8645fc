"""Detect and collapse periodic runs (consecutive repetitions) in text."""

"""Substring deduplication with suffix automata: removes passages that occur in an earlier document."""

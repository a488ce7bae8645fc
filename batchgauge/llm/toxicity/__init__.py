"""Toxicity scores from a weighted finite-state grammar of insults and threats. `scoring` is the entry point."""

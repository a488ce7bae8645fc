"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes."""

"""Remove repeated passages using a distributed suffix array. `repeats` is the entry point."""

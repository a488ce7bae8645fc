"""PII detection in text using weak supervision. The entry point is the `detection` module."""

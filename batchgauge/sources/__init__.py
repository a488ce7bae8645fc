"""Readers for plant data and writers for results."""

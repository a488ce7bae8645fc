"""Composable operators that take and return DataFrames."""
